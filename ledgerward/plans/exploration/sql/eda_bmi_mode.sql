-- uses: complete
SELECT bmi, count(*) AS n FROM complete WHERE stroke = 1 GROUP BY bmi ORDER BY n DESC, bmi LIMIT 1
