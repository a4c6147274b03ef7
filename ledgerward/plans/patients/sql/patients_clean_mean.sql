-- uses: mean_filled
FROM mean_filled
