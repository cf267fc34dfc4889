-- uses: churn_training_set, temporal_split
WITH logged AS (
    SELECT user_id, feature,
           CASE WHEN feature IN ('active_days', 'order_frequency', 'monetary_per_day') THEN x
                WHEN x > -1 THEN ln(1 + x) END AS v
    FROM (
        UNPIVOT churn_training_set
        ON total_sales_amount, avg_order_amount, avg_quantity_per_order, total_quantity,
           active_days, order_frequency, monetary_per_day, avg_days_between_orders
        INTO NAME feature VALUE x
    )
), moments AS (
    SELECT feature, avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS deviation
    FROM logged JOIN temporal_split USING (user_id) WHERE split = 'train' GROUP BY feature
), scaled AS (
    SELECT user_id, split, churn, feature, (v - mean) / deviation AS z
    FROM logged JOIN temporal_split USING (user_id) LEFT JOIN moments USING (feature)
)
PIVOT scaled ON feature IN (
    total_sales_amount, avg_order_amount, avg_quantity_per_order, total_quantity,
    active_days, order_frequency, monetary_per_day, avg_days_between_orders
) USING first(z)
