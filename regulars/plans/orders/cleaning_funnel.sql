-- uses: clean_orders, order_cuisines, inlier_order_cuisines, distinct_orders
WITH staged AS (
    SELECT 1 AS stage_no, order_no, user_id, r_id FROM food_orders
    UNION ALL SELECT 2 AS stage_no, order_no, user_id, r_id FROM clean_orders
    UNION ALL SELECT 3 AS stage_no, order_no, user_id, r_id FROM order_cuisines
    UNION ALL SELECT 4 AS stage_no, order_no, user_id, r_id FROM inlier_order_cuisines
    UNION ALL SELECT 5 AS stage_no, order_no, user_id, r_id FROM distinct_orders
), counted AS (
    SELECT stage_no, stage, count(order_no) AS row_count, count(DISTINCT order_no) AS order_count,
           count(DISTINCT user_id) AS user_count, count(DISTINCT r_id) AS restaurant_count
    FROM (VALUES (1, 'raw'), (2, 'clean'), (3, 'cuisines'), (4, 'inliers'), (5, 'distinct'))
        stages(stage_no, stage)
    LEFT JOIN staged USING (stage_no)
    GROUP BY ALL
)
SELECT *, coalesce(lag(order_count) OVER w - order_count, 0) AS orders_lost,
       order_count / nullif(first_value(order_count) OVER w, 0) AS kept_share
FROM counted
WINDOW w AS (ORDER BY stage_no)
