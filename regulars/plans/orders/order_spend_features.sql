-- uses: distinct_orders
WITH sorted AS (
    SELECT cost, row_number() OVER (ORDER BY cost) - 1 AS place, count(*) OVER () AS n
    FROM distinct_orders
)
SELECT order_no,
       month(order_date)::INT AS order_month,
       (isodow(order_date) - 1)::INT AS order_day,
       (order_day >= 5)::INT AS is_weekend,
       CASE WHEN cost <= (SELECT cost FROM sorted WHERE place = (n - 1) // 3) THEN 'low'
            WHEN cost <= (SELECT cost FROM sorted WHERE place = 2 * (n - 1) // 3) THEN 'mid'
            ELSE 'high' END AS cost_level,
       round_even(round(100 * sales_amount / nullif(sales_qty, 0), 7), 0) / 100
           AS avg_price_per_item,
       round(avg_price_per_item - cost, 2) AS cost_diff,
       CASE WHEN cost_diff < -100 THEN 'under_spender'
            WHEN cost_diff <= 100 THEN 'expected_level'
            WHEN cost_diff <= 500 THEN 'premium_spender'
            ELSE 'vip_spender' END AS spending_level
FROM distinct_orders
