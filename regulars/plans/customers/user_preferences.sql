-- uses: inlier_order_cuisines, popular_categories
SELECT user_id,
       count(*)::INT AS preference_count,
       count(rank)::INT AS popular_region_count,
       preference_count - popular_region_count AS rare_preference_count,
       round_even(100 * popular_region_count / preference_count, 0) / 100 AS preference_density,
       (preference_count >= 2)::INT AS has_multiple_preferences,
       bool_and(category = 'unknown')::INT AS is_unknown_preference,
       (preference_count NOT IN (2, 3, 4))::INT AS is_extreme_preference,
       (preference_count = 1)::INT AS is_single_region_user,
       (rare_preference_count = 0)::INT AS is_only_popular_region_user,
       (popular_region_count = 0)::INT AS is_only_rare_region_user,
       bool_or(category = 'north indian')::INT AS prefers_north_indian_group,
       bool_or(category = 'south indian')::INT AS prefers_south_indian_group,
       bool_or(category = 'asian')::INT AS prefers_chinese_group,
       bool_or(category IN ('western', 'asian'))::INT AS prefers_international_group,
       CASE WHEN is_unknown_preference = 1 THEN 'Unknown'
            WHEN preference_count = 1 THEN 'Single_Preference'
            WHEN preference_count <= 3 THEN 'Moderate_Diversity'
            ELSE 'High_Diversity' END AS preference_type
FROM (SELECT DISTINCT user_id, category FROM inlier_order_cuisines)
LEFT JOIN popular_categories USING (category)
GROUP BY user_id
