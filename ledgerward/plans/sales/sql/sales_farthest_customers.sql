-- uses: sales
WITH customers AS (
    SELECT sale_id, country, name, city, latitude AS x, longitude AS y
    FROM sales
    WHERE isfinite(latitude) AND isfinite(longitude)
    QUALIFY sale_id = min(sale_id) OVER (PARTITION BY country, name, city)
), from_centre AS (
    SELECT *, sqrt((x - avg(x) OVER own) ** 2 + (y - avg(y) OVER own) ** 2) AS distance
    FROM customers
    WINDOW own AS (PARTITION BY country)
), firsts AS (
    SELECT DISTINCT ON (country) *
    FROM (FROM from_centre QUALIFY distance >= max(distance) OVER (PARTITION BY country) - 1e-9)
    ORDER BY name NULLS LAST, city NULLS LAST
), pairs AS (
    SELECT
        a.country, a.name AS name_1, a.city AS city_1, b.name AS name_2, b.city AS city_2,
        sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance
    FROM firsts AS a
    LEFT JOIN customers AS b ON a.country IS NOT DISTINCT FROM b.country AND a.sale_id <> b.sale_id
)
SELECT DISTINCT ON (country) *
FROM (
    FROM pairs
    QUALIFY distance IS NULL OR distance >= max(distance) OVER (PARTITION BY country) - 1e-9
)
ORDER BY name_2 NULLS LAST, city_2 NULLS LAST
