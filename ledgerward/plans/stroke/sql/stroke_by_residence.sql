-- uses: complete
SELECT residence_type, stroke, count(*) AS n FROM complete GROUP BY ALL
