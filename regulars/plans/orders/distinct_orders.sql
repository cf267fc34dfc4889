-- uses: clean_orders, inlier_order_cuisines
SELECT * EXCLUDE (cuisine) FROM clean_orders
WHERE order_no IN (
    SELECT min(order_no) FROM inlier_order_cuisines GROUP BY r_id, user_id, order_date
)
