-- uses: order_cuisines, inlier_order_cuisines
WITH measured AS (
    SELECT 'raw' AS stage, measure, x AS v
    FROM (UNPIVOT order_cuisines ON sales_qty, sales_amount, cost INTO NAME measure VALUE x)
    UNION ALL
    SELECT 'log', measure, ln(1 + x)
    FROM (UNPIVOT inlier_order_cuisines ON sales_qty, sales_amount, cost INTO NAME measure VALUE x)
), spans AS (
    SELECT stage, measure, min(v) AS low, max(v) - min(v) AS span FROM measured GROUP BY ALL
), counted AS (
    SELECT stage, measure, if(span = 0, 0, least(floor(50 * (v - low) / span), 49)) AS bin,
           count(*) AS found
    FROM measured JOIN spans USING (stage, measure) GROUP BY ALL
)
SELECT stage, measure, bin::INT AS bin, low + bin * span / 50 AS bin_start,
       low + (bin + 1) * span / 50 AS bin_end, coalesce(found, 0) AS row_count
FROM (SELECT *, unnest(range(50)) AS bin FROM spans) LEFT JOIN counted USING (stage, measure, bin)
