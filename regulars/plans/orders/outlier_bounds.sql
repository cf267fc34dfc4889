-- uses: order_cuisines
WITH logs AS (
    SELECT measure, CASE WHEN x > -1 THEN ln(1 + x) END AS v
    FROM (UNPIVOT order_cuisines ON sales_qty, sales_amount, cost INTO NAME measure VALUE x)
), bounds AS (
    SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM unnest(['sales_qty', 'sales_amount', 'cost']) m(measure) LEFT JOIN logs USING (measure)
    GROUP BY measure
)
SELECT measure, count(logs.measure) AS row_count, q1, q3, lower_bound, upper_bound,
       row_count - count(*) FILTER (v BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9) AS outliers
FROM bounds LEFT JOIN logs USING (measure)
GROUP BY measure, q1, q3, lower_bound, upper_bound
