-- uses: uploaded_pairs
SELECT
    residence_type AS area, stroke, work_type,
    round(avg(age)::DECIMAL(22, 10), 1)::DOUBLE AS avg_age
FROM uploaded_pairs
WHERE residence_type IN ('Urban', 'Rural')
GROUP BY ALL
ORDER BY area, stroke
