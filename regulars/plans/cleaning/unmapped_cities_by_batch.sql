-- uses: clean_orders
WITH cities AS (
    SELECT city, count(*) AS order_count,
           (SELECT min(priority) FROM city_regions m WHERE m.city = o.city) AS mapped_from
    FROM clean_orders o GROUP BY city
)
SELECT priority,
       (row_number() OVER (PARTITION BY priority ORDER BY order_count DESC, city))::INT AS rank,
       city, order_count
FROM (SELECT DISTINCT priority FROM city_regions)
JOIN cities ON coalesce(mapped_from > priority, true)
QUALIFY rank <= 10 OR priority = (SELECT max(priority) FROM city_regions)
