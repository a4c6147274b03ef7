-- uses: curves
FROM curves
