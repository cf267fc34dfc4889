-- uses: restaurant_listings, rejected_orders
SELECT order_no, order_date, user_id, r_id, sales_qty, sales_amount,
       name, city, region, rating, rating_count, cost, cuisine
FROM food_orders JOIN restaurant_listings USING (r_id)
WHERE order_no NOT IN (SELECT order_no FROM rejected_orders)
