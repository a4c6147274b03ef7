-- uses: complete
FROM complete
