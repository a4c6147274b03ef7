-- uses: known_customers
SELECT
    (floor(trunc(avg_utilization_ratio * 100) / 10) * 10)::BIGINT AS pct_lo,
    pct_lo + 10 AS pct_hi,
    (sum(customer_age) // count(*))::BIGINT AS mean_age
FROM known_customers
WHERE customer_age IS NOT NULL AND isfinite(avg_utilization_ratio)
GROUP BY ALL
