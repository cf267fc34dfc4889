-- uses: order_cuisines, outlier_bounds
SELECT * FROM order_cuisines
WHERE order_no NOT IN (
    SELECT order_no
    FROM (UNPIVOT order_cuisines ON sales_qty, sales_amount, cost INTO NAME measure VALUE x)
    JOIN outlier_bounds USING (measure)
    WHERE if(x > -1, ln(1 + x) NOT BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9, true)
)
