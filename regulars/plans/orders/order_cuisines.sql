-- uses: clean_orders
WITH pieces AS (
    SELECT *, unnest(string_split(cuisine, ',')) AS piece,
           generate_subscripts(string_split(cuisine, ','), 1)::INT AS pos
    FROM clean_orders
), tokens AS (
    SELECT *, regexp_replace(lower(piece), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS token
    FROM pieces
)
SELECT order_no, pos, user_id, r_id, order_date, sales_qty, sales_amount, cost, t.token,
       coalesce(c.category, t.token) AS category
FROM tokens t LEFT JOIN cuisine_categories c ON t.token = c.token
WHERE c.token IS NULL OR c.category IS NOT NULL
