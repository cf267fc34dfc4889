-- uses: temporal_split
SELECT side, count(user_id) AS user_count, count(*) FILTER (churn = 1) AS churned,
       count(*) FILTER (churn = 0) AS stayed, churned / nullif(user_count, 0) AS churn_share,
       stayed / nullif(churned, 0) AS class_ratio
FROM unnest(['train', 'test', 'all']) sides(side) LEFT JOIN temporal_split ON side IN (split, 'all')
GROUP BY side
