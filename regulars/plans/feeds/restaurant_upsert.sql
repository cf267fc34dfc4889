-- uses: restaurant_csv_ingest
WITH initial AS (
    SELECT id, name, city, rating, rating_count, cost, cuisine, address
    FROM restaurants WHERE id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
), winners AS (
    SELECT * FROM restaurant_csv_ingest WHERE status = 'ok'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
)
SELECT id, name, city, rating, rating_count, cost, cuisine, address, line_no AS source_line,
       if(id IN (SELECT id FROM initial), 'updated', 'inserted') AS change
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM initial WHERE id NOT IN (SELECT id FROM winners)
