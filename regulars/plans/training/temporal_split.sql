-- uses: churn_training_set
SELECT user_id, last_order_date, churn,
       if(last_order_date < DATE '2019-12-01', 'train', 'test') AS split
FROM churn_training_set
