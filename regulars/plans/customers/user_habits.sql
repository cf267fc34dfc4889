WITH counted AS (
    SELECT user_id, r_id, dayname(order_date) AS weekday,
           count(*) OVER (PARTITION BY user_id, dayname(order_date)) AS on_weekday,
           count(*) OVER (PARTITION BY user_id, r_id) AS at_restaurant
    FROM food_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT user_id,
       first(weekday ORDER BY on_weekday DESC, weekday) AS most_active_weekday,
       first(r_id ORDER BY r_id IS NULL, at_restaurant DESC, r_id) AS most_visited_restaurant
FROM counted
GROUP BY user_id
HAVING count(*) >= 2
