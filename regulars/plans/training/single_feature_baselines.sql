-- uses: churn_training_set
WITH steps AS (
    SELECT feature, x, sum(churn) AS churned, sum(1 - churn) AS stayed
    FROM (
        UNPIVOT churn_training_set
        ON total_sales_amount, avg_order_amount, avg_quantity_per_order, total_quantity,
           active_days, order_frequency, monetary_per_day, avg_days_between_orders
        INTO NAME feature VALUE x
    )
    GROUP BY feature, x
), running AS (
    SELECT *, sum(churned) OVER w AS tp, sum(stayed) OVER w AS fp
    FROM steps WINDOW w AS (PARTITION BY feature ORDER BY x)
), areas AS (
    SELECT feature,
           sum(stayed * (tp - churned / 2)) / sum(stayed) / sum(churned) AS roc_area,
           sum(churned * tp / (tp + fp)) / sum(churned) AS average_precision
    FROM running GROUP BY feature HAVING sum(stayed) > 0 AND sum(churned) > 0
)
SELECT * FROM unnest([
    'total_sales_amount', 'avg_order_amount', 'avg_quantity_per_order', 'total_quantity',
    'active_days', 'order_frequency', 'monetary_per_day', 'avg_days_between_orders'
]) inputs(feature)
LEFT JOIN areas USING (feature)
