-- uses: distinct_orders
WITH buyers AS (
    SELECT user_id, date_trunc('month', min(order_date)) AS first_month
    FROM distinct_orders
    GROUP BY user_id
), cohorts AS (
    SELECT first_month, count(*) AS cohort_size FROM buyers GROUP BY first_month
), calendar AS (
    SELECT *,
           unnest(range(1 + date_diff('month', first_month, (SELECT max(order_date) FROM distinct_orders))))
               AS months_since
    FROM cohorts
), activity AS (
    SELECT first_month,
           date_diff('month', first_month, order_date) AS months_since,
           count(DISTINCT user_id) AS users,
           sum(sales_amount) AS sales
    FROM distinct_orders JOIN buyers USING (user_id)
    GROUP BY ALL
)
SELECT strftime(first_month, '%Y-%m') AS cohort,
       months_since::INTEGER AS months_since,
       cohort_size,
       coalesce(users, 0) AS active_users,
       coalesce(users, 0) / cohort_size AS retention,
       coalesce(sales, 0) AS total_sales,
       sum(sales) OVER (PARTITION BY first_month ORDER BY months_since) / cohort_size
           AS cumulative_sales_per_user
FROM calendar LEFT JOIN activity USING (first_month, months_since)
