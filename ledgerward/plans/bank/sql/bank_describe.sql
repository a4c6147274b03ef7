-- uses: bank_measures
SELECT
    column_name, count(value) AS n, count(*) - count(value) AS n_null,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM bank_measures
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(value) AS n, count(*) - count(value) AS n_null
FROM bank_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    attrition_flag, gender, education_level, marital_status, income_category, card_category
))
GROUP BY column_name
