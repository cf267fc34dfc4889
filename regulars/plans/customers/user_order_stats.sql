-- uses: distinct_orders
SELECT user_id,
       count(*) AS total_order_count,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (last_order_date - first_order_date)::INT AS active_days,
       sum(sales_qty) AS total_quantity,
       avg(sales_qty) AS avg_quantity_per_order,
       coalesce(sum(sales_amount) FILTER (sales_amount > 0), 0) AS total_sales_amount,
       avg(sales_amount) FILTER (sales_amount > 0) AS avg_order_amount,
       (max(latest) - last_order_date)::INT AS days_since_last_order,
       days_since_last_order / (active_days + 1) AS recency_ratio,
       total_order_count / (active_days + 1) AS order_frequency,
       total_sales_amount / (active_days + 1) AS monetary_per_day,
       count(DISTINCT order_date) - 1 AS revisit_count,
       active_days / (total_order_count + 1) AS avg_days_between_orders,
       revisit_count / (total_order_count + 1) AS revisit_rate
FROM (SELECT *, max(order_date) OVER () AS latest FROM distinct_orders)
GROUP BY user_id
