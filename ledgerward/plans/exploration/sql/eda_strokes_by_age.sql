-- uses: complete
SELECT age, count(*) AS n FROM complete WHERE stroke = 1 GROUP BY age
