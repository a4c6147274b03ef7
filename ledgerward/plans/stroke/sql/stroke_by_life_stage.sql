SELECT stage, count(age) AS n, 100 * n / nullif(sum(n) OVER (), 0) AS pct
FROM (
    VALUES ('child', NULL, 10), ('adolescent', 11, 18), ('young', 19, 26), ('adult', 27, 59),
        ('senior', 60, NULL)
) AS stages(stage, youngest, oldest)
LEFT JOIN (SELECT age FROM patient_demographics JOIN patient_health USING (id) WHERE stroke = 1)
    ON age BETWEEN coalesce(youngest, age) AND coalesce(oldest, age)
GROUP BY stage
