SELECT user_id, age, gender, marital_status, occupation, monthly_income,
       educational_qualifications, family_size
FROM app_users WHERE user_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY user_id)
