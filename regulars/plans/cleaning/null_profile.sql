WITH listed AS (
    SELECT * FROM restaurants QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
), joined AS (
    SELECT order_date,
           if(isfinite(sales_qty), sales_qty, NULL) AS sales_qty,
           if(isfinite(sales_amount), sales_amount, NULL) AS sales_amount,
           currency, user_id, r_id, id, name, city, rating, rating_count, cost, cuisine, address
    FROM food_orders LEFT JOIN listed ON r_id = id
), counted AS (
    SELECT count(*) AS row_count, count(COLUMNS(*)) FROM joined
)
SELECT column_name, row_count, row_count - filled AS null_count,
       null_count / nullif(row_count, 0) AS null_share
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
