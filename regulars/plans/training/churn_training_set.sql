-- uses: user_features
SELECT user_id, total_sales_amount, avg_order_amount, avg_quantity_per_order, total_quantity,
       active_days::DOUBLE AS active_days, order_frequency, monetary_per_day,
       avg_days_between_orders, age, gender, marital_status, occupation, monthly_income,
       educational_qualifications, family_size, last_order_date, churn
FROM user_features
WHERE churn IS NOT NULL AND avg_order_amount IS NOT NULL
