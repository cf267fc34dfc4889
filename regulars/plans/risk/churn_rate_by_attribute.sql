-- uses: user_features, churn_training_set
SELECT attribute, value, count(*) AS user_count, sum(churn)::BIGINT AS churned,
       churned / user_count AS churn_rate,
       (row_number() OVER (PARTITION BY attribute ORDER BY churn_rate DESC, value))::INT AS rank
FROM (
    UNPIVOT user_features ON gender, marital_status, occupation, region, preference_type
    INTO NAME attribute VALUE value
)
WHERE user_id IN (SELECT user_id FROM churn_training_set)
GROUP BY attribute, value
