WITH cut AS (
    SELECT line_no, file_name,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",\r\n]*)){7}')
                THEN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",\r\n]*)', 1)
           END AS quoted
    FROM order_feed
), fields AS (
    SELECT line_no, file_name,
           [nullif(if(q LIKE '"%', replace(q[2:-2], '""', '"'), q), '') FOR q IN quoted] AS f
    FROM cut
), checked AS (
    SELECT *, CASE
        WHEN f IS NULL THEN 'malformed'
        WHEN f[1] = 'order_no' THEN 'header'
        WHEN f[1] IS NULL
          OR NOT regexp_full_match(f[1], '[0-9]{1,18}(\.0)?')
          OR NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          OR f[2] LIKE '0000%'
          OR f[2] IS NOT NULL AND TRY_CAST(f[2] AS DATE) IS NULL
          OR NOT regexp_full_match(f[3], '-?[0-9]{1,18}(\.[0-9]+)?')
          OR NOT regexp_full_match(f[4], '-?[0-9]{1,18}(\.[0-9]+)?')
          OR NOT regexp_full_match(f[6], '[0-9]{1,18}(\.0)?')
          OR NOT regexp_full_match(f[7], '[0-9]{1,18}(\.0)?') THEN 'bad_value'
        ELSE 'ok' END AS status,
        if(status = 'ok', f, NULL) AS v
    FROM fields
)
SELECT line_no, file_name, status,
       split_part(v[1], '.', 1)::BIGINT AS order_no,
       v[2]::DATE AS order_date,
       v[3]::DOUBLE AS sales_qty,
       v[4]::DOUBLE AS sales_amount,
       v[5] AS currency,
       split_part(v[6], '.', 1)::BIGINT AS user_id,
       split_part(v[7], '.', 1)::BIGINT AS r_id
FROM checked
