-- uses: complete
FROM complete WHERE stroke = 1 AND age < 18
