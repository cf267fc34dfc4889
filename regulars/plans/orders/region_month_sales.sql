-- uses: distinct_orders
SELECT ['region_month', 'region', 'month', 'total'][grouping(area, period) + 1] AS level,
       coalesce(area, 'All') AS region, coalesce(period, 'All') AS month,
       count(*) AS order_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT r_id) AS restaurant_count, sum(sales_amount) AS total_sales,
       avg(sales_amount) AS avg_order_amount
FROM (
    SELECT *, coalesce(region, 'Unmapped') AS area, strftime(order_date, '%Y-%m') AS period
    FROM distinct_orders
)
GROUP BY CUBE (area, period)
HAVING count(*) > 0
