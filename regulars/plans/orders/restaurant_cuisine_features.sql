-- uses: inlier_order_cuisines
SELECT r_id,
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
       bool_or(category = 'western')::INT AS western,
       (count(DISTINCT category) FILTER (is_known))::INT AS cuisine_variety,
       (cuisine_variety = 1)::INT AS single_cuisine,
       (indian + north_indian + south_indian) / nullif(cuisine_variety, 0) AS indian_focus,
       (asian + western + middle_eastern) / nullif(cuisine_variety, 0) AS global_ratio,
       (dessert + beverages) / nullif(cuisine_variety, 0) AS sweet_ratio,
       fast_food / nullif(cuisine_variety, 0) AS snack_focus,
       coalesce(list(DISTINCT category ORDER BY category) FILTER (is_known), []) AS main_cuisines
FROM (
    SELECT r_id, category, category IN (
        'asian', 'beverages', 'dessert', 'fast food', 'healthy', 'indian', 'meat/grill',
        'middle eastern', 'north indian', 'seafood', 'south indian', 'western'
    ) AS is_known
    FROM inlier_order_cuisines
)
GROUP BY r_id
