SELECT user_id,
       count(*) AS total_order_count,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (last_order_date - first_order_date)::INT AS active_days,
       coalesce(sum(sales_qty) FILTER (isfinite(sales_qty)), 0) AS total_quantity,
       avg(sales_qty) FILTER (isfinite(sales_qty)) AS avg_quantity_per_order,
       sum(sales_amount) FILTER (isfinite(sales_amount) AND sales_amount > 0) AS total_sales_amount,
       avg(sales_amount) FILTER (isfinite(sales_amount) AND sales_amount > 0) AS avg_order_amount,
       (max(latest) - 100 - last_order_date)::INT AS days_since_last_order,
       days_since_last_order / (active_days + 1) AS recency_ratio,
       total_order_count / (active_days + 1) AS order_frequency,
       total_sales_amount / (active_days + 1) AS monetary_per_day,
       total_order_count - 1 AS revisit_count,
       active_days / revisit_count AS avg_days_between_orders,
       (days_since_last_order > 100)::INT AS churn
FROM (SELECT *, max(order_date) OVER () AS latest FROM food_orders)
WHERE order_date IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) >= 2
