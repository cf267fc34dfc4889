-- uses: clean_orders
WITH cities AS (
    SELECT city, count(*) AS orders,
           (SELECT min(priority) FROM city_regions m WHERE m.city = o.city) AS mapped_from
    FROM clean_orders o GROUP BY city
), counted AS (
    SELECT priority,
           (SELECT count(*) FROM clean_orders) AS order_count,
           (SELECT coalesce(sum(orders), 0) FROM cities WHERE mapped_from <= priority) AS mapped,
           (SELECT count(*) FROM cities WHERE coalesce(mapped_from > priority, true)) AS unmapped
    FROM (SELECT DISTINCT priority FROM city_regions)
)
SELECT priority, order_count, mapped::BIGINT AS mapped_orders,
       mapped / nullif(order_count, 0) AS coverage, unmapped AS unmapped_cities
FROM counted
