-- uses: clean_orders
SELECT count(*) AS order_count,
       count(*) FILTER (rating = 'Unrated') AS unrated_orders,
       unrated_orders / nullif(order_count, 0) AS unrated_share
FROM clean_orders
