-- uses: bank_measures
SELECT
    a.column_name AS column_a,
    b.column_name AS column_b,
    count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM bank_measures AS a JOIN bank_measures AS b USING (row_no)
GROUP BY ALL
