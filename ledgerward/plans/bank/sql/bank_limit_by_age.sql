-- uses: known_customers
SELECT
    width,
    (floor(customer_age / width) * width)::INT AS age_lo,
    age_lo + width - 1 AS age_hi,
    (sum(trunc(credit_limit)::BIGINT) // count(*))::BIGINT AS mean_limit
FROM (SELECT *, unnest([5, 10]) AS width FROM known_customers)
WHERE customer_age IS NOT NULL AND isfinite(credit_limit)
GROUP BY ALL
