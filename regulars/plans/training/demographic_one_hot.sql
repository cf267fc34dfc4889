-- uses: churn_training_set
WITH entries AS (
    SELECT user_id, unnest(range(7)) AS attribute,
           unnest([gender, marital_status, occupation, monthly_income, educational_qualifications,
                   NULL, NULL]) AS word,
           unnest([NULL, NULL, NULL, NULL, NULL, family_size, age]) AS amount
    FROM churn_training_set
), numbered AS (
    SELECT user_id,
           dense_rank() OVER (ORDER BY attribute, word NULLS LAST, amount NULLS LAST) - 1 AS slot
    FROM entries
)
SELECT user_id, list(slot::INT ORDER BY slot) AS slots,
       (SELECT max(slot) + 1 FROM numbered)::INT AS width
FROM numbered
GROUP BY user_id
