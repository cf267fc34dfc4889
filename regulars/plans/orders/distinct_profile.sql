-- uses: enriched_orders
WITH counted AS (
    SELECT count(DISTINCT COLUMNS([
               'user_id', 'r_id', 'order_date', 'name', 'city', 'region', 'rating', 'rating_count',
               'cost_level', 'spending_level', 'rating_level', 'restaurant_review_scale',
               'cost_per_rating_level', 'preference_type', 'gender', 'marital_status', 'occupation',
               'monthly_income', 'educational_qualifications', 'first_order_date',
               'last_order_date', 'most_active_weekday'
           ])),
           coalesce(list_unique(flatten(list(categories))), 0) AS categories,
           coalesce(list_unique(flatten(list(main_cuisines))), 0) AS main_cuisines
    FROM enriched_orders
)
SELECT column_name, column_name IN ('categories', 'main_cuisines') AS is_list,
       found::BIGINT AS distinct_values,
       (row_number() OVER (ORDER BY found DESC, column_name))::INT AS rank
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE found)
