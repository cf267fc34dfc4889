-- uses: restaurant_listings
SELECT o.*, CASE
    WHEN order_date IS NULL OR currency IS NULL OR user_id IS NULL OR o.r_id IS NULL
      OR NOT coalesce(isfinite(sales_qty) AND isfinite(sales_amount), false) THEN 'missing_field'
    WHEN l.r_id IS NULL THEN 'unknown_restaurant'
    WHEN NOT complete THEN 'incomplete_restaurant'
    WHEN regexp_replace(currency, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') = 'USD'
        THEN 'dollar_order'
    WHEN sales_amount < 0 THEN 'negative_amount' END AS reason
FROM food_orders o LEFT JOIN restaurant_listings l ON o.r_id = l.r_id
WHERE reason IS NOT NULL
