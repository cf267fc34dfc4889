WITH cut AS (
    SELECT line_no, file_name,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",\r\n]*)){12}')
                THEN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",\r\n]*)', 1)
           END AS quoted
    FROM restaurant_feed
), fields AS (
    SELECT line_no, file_name,
           [nullif(if(q LIKE '"%', replace(q[2:-2], '""', '"'), q), '') FOR q IN quoted] AS f
    FROM cut
), checked AS (
    SELECT *, CASE
        WHEN f IS NULL THEN 'malformed'
        WHEN f[1] = 'row_no' THEN 'header'
        WHEN f[2] IS NULL OR NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_value'
        ELSE 'ok' END AS status,
        if(status = 'ok', f, NULL) AS v
    FROM fields
)
SELECT line_no, file_name, status, v[2]::BIGINT AS id, v[3] AS name, v[4] AS city, v[5] AS rating,
       v[6] AS rating_count, v[7] AS cost, v[8] AS cuisine, v[11] AS address
FROM checked
