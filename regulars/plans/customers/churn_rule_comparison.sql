-- uses: user_ltv_churn
SELECT limit_days,
       count(user_id) AS user_count,
       count(*) FILTER (days_since_last_order > limit_days) AS churned,
       churned / nullif(user_count, 0) AS churn_rate,
       coalesce(sum(total_sales_amount) FILTER (days_since_last_order > limit_days), 0)
           AS churned_sales,
       avg(((days_since_last_order > limit_days)::INT = churn)::INT) AS agreement
FROM unnest([30, 60, 100, 150, 200]) limits(limit_days) LEFT JOIN user_ltv_churn ON true
GROUP BY limit_days
