-- uses: sales
WITH marked AS (
    SELECT
        *,
        sum(price) OVER (PARTITION BY country, city) AS city_revenue,
        count(account_created) OVER (PARTITION BY country, name, account_created) AS account_sales
    FROM sales
)
SELECT
    country,
    count(*) AS n_sales,
    coalesce(sum(price), 0)::BIGINT AS revenue,
    count(DISTINCT city) AS n_cities,
    count(DISTINCT (name, account_created)) FILTER (account_sales > 0) AS n_customers,
    count(DISTINCT (name, account_created)) FILTER (account_sales > 1) AS n_repeat_customers,
    first(city ORDER BY city_revenue DESC, city NULLS LAST) FILTER (price IS NOT NULL) AS top_city,
    max(last_login) AS latest_login
FROM marked
GROUP BY country
