-- uses: complete
SELECT
    stroke, ever_married, count(*) AS n, avg(age) AS mean, stddev_samp(age) AS std,
    min(age) AS minimum, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
    quantile_cont(age, 0.75) AS q3, max(age) AS maximum
FROM complete
GROUP BY GROUPING SETS ((stroke, ever_married), (stroke))
