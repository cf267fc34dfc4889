-- uses: inlier_order_cuisines
SELECT user_id,
       list(DISTINCT category ORDER BY category) AS categories,
       bool_or(category = 'asian')::INT AS asian,
       bool_or(category = 'beverages')::INT AS beverages,
       bool_or(category = 'dessert')::INT AS dessert,
       bool_or(category = 'fast food')::INT AS fast_food,
       bool_or(category = 'healthy')::INT AS healthy,
       bool_or(category = 'indian')::INT AS indian,
       bool_or(category = 'meat/grill')::INT AS meat_grill,
       bool_or(category = 'middle eastern')::INT AS middle_eastern,
       bool_or(category = 'north indian')::INT AS north_indian,
       bool_or(category = 'seafood')::INT AS seafood,
       bool_or(category = 'south indian')::INT AS south_indian,
       bool_or(category = 'western')::INT AS western
FROM inlier_order_cuisines
GROUP BY user_id
