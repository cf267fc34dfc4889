-- uses: inlier_order_cuisines
SELECT (row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, category))::INT AS rank,
       category, count(DISTINCT user_id) AS user_count,
       user_count / (SELECT count(DISTINCT user_id) FROM inlier_order_cuisines) AS user_share
FROM inlier_order_cuisines
GROUP BY category
QUALIFY rank <= 5
