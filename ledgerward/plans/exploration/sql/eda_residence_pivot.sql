-- uses: complete
SELECT
    residence_type,
    count(*) FILTER (stroke = 0) AS n_no_stroke,
    count(*) FILTER (stroke = 1) AS n_stroke
FROM complete
GROUP BY residence_type
