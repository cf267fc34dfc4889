WITH month_ends AS (
    SELECT least(last_day(unnest(generate_series(
               date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH
           ))), max(order_date)) AS as_of
    FROM food_orders
), states AS (
    SELECT as_of, user_id, as_of - max(order_date) > 200 AS gone
    FROM month_ends JOIN food_orders ON order_date <= as_of
    WHERE user_id IS NOT NULL
    GROUP BY as_of, user_id
    HAVING count(*) >= 2
), compared AS (
    SELECT *, lag(gone, 1, false) OVER (PARTITION BY user_id ORDER BY as_of) AS was_gone FROM states
)
SELECT as_of, count(user_id) AS user_count, count(*) FILTER (gone) AS churned,
       churned / nullif(user_count, 0) AS churn_rate,
       count(*) FILTER (gone AND NOT was_gone) AS newly_churned,
       count(*) FILTER (was_gone AND NOT gone) AS returned
FROM month_ends LEFT JOIN compared USING (as_of)
GROUP BY as_of
