-- uses: complete
WITH boxed AS (
    SELECT
        work_type, age,
        quantile_cont(age, 0.25) OVER own AS q1,
        quantile_cont(age, 0.5) OVER own AS median,
        quantile_cont(age, 0.75) OVER own AS q3,
        age BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM complete
    WHERE stroke = 1 AND age > 18
    WINDOW own AS (PARTITION BY work_type)
)
SELECT
    work_type, count(*) AS n, q1, median, q3,
    min(age) FILTER (inside) AS whisker_lo,
    max(age) FILTER (inside) AS whisker_hi,
    count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY ALL
