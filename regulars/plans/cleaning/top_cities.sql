-- uses: clean_orders
SELECT (row_number() OVER (ORDER BY count(*) DESC, city))::INT AS rank,
       city, region, count(*) AS order_count, count(*) OVER () AS distinct_cities
FROM clean_orders
GROUP BY city, region
QUALIFY rank <= 10
