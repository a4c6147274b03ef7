-- uses: sales
SELECT needle, country, sum(price)::BIGINT AS revenue
FROM sales JOIN (VALUES ('united'), ('aust')) AS needles(needle) ON contains(lower(country), needle)
WHERE price IS NOT NULL
GROUP BY ALL
