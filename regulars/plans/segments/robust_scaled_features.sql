-- uses: user_order_stats
WITH users AS (
    SELECT user_id, total_sales_amount, total_order_count, avg_order_amount, avg_quantity_per_order,
           total_quantity, active_days, order_frequency, monetary_per_day, days_since_last_order,
           avg_days_between_orders, recency_ratio
    FROM user_order_stats WHERE avg_order_amount IS NOT NULL
), scaled AS (
    SELECT user_id, feature, (x - median(x) OVER w) / coalesce(
               nullif(quantile_cont(x, 0.75) OVER w - quantile_cont(x, 0.25) OVER w, 0), 1
           ) AS z
    FROM (UNPIVOT users ON COLUMNS(* EXCLUDE (user_id)) INTO NAME feature VALUE x)
    WINDOW w AS (PARTITION BY feature)
)
PIVOT scaled ON feature IN (
    total_sales_amount, total_order_count, avg_order_amount, avg_quantity_per_order, total_quantity,
    active_days, order_frequency, monetary_per_day, days_since_last_order, avg_days_between_orders,
    recency_ratio
) USING first(z)
