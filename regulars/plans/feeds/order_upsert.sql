-- uses: order_csv_ingest
WITH winners AS (
    SELECT * FROM order_csv_ingest WHERE status = 'ok'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY order_no)
)
SELECT order_no, order_date, sales_qty, sales_amount, currency, user_id, r_id,
       line_no AS source_line,
       if(order_no IN (SELECT order_no FROM food_orders), 'updated', 'inserted') AS change
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM food_orders WHERE order_no NOT IN (SELECT order_no FROM winners)
