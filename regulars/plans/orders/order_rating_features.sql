-- uses: distinct_orders
SELECT order_no,
       (rating = 'Unrated')::INT AS is_unrated,
       CASE WHEN regexp_full_match(rating, ' *[0-9]+(\.[0-9]+)? *') THEN trim(rating)::DOUBLE END
           AS numeric_rating,
       CASE WHEN is_unrated = 1 THEN 'unrated'
            WHEN numeric_rating IS NULL THEN 'unknown'
            WHEN numeric_rating < 3.5 THEN 'low'
            WHEN numeric_rating < 4.2 THEN 'mid'
            ELSE 'high' END AS rating_level,
       CASE WHEN rating_count = 'Too Few Ratings' THEN 'tiny'
            WHEN rating_count IN ('20+ ratings', '50+ ratings') THEN 'small'
            WHEN rating_count IN ('100+ ratings', '500+ ratings') THEN 'medium'
            WHEN rating_count IN ('1K+ ratings', '5K+ ratings') THEN 'large'
            WHEN rating_count = '10K+ ratings' THEN 'huge'
            ELSE 'unknown' END AS restaurant_review_scale,
       round_even(round(100 * cost / nullif(numeric_rating, 0), 7), 0) / 100 AS cost_per_rating,
       CASE WHEN cost_per_rating IS NULL THEN 'Unrated'
            WHEN cost_per_rating <= 50 THEN 'Good Value'
            WHEN cost_per_rating <= 65 THEN 'Average'
            ELSE 'Poor Value' END AS cost_per_rating_level
FROM distinct_orders
