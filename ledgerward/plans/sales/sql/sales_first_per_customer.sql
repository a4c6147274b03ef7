-- uses: sales
SELECT country, name, city, sale_id, price, latitude, longitude
FROM sales
QUALIFY sale_id = min(sale_id) OVER (PARTITION BY country, name, city)
