-- uses: order_cuisines
SELECT token, count(*) AS row_count, count(DISTINCT order_no) AS order_count,
       count(DISTINCT r_id) AS restaurant_count,
       (row_number() OVER (ORDER BY count(*) DESC, token))::INT AS rank
FROM order_cuisines
WHERE category NOT IN (
    'asian', 'beverages', 'dessert', 'fast food', 'healthy', 'indian', 'meat/grill',
    'middle eastern', 'north indian', 'seafood', 'south indian', 'western'
)
GROUP BY token
