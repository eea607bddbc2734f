-- Customer keys per segment.
-- Uses: trading_histories
SELECT segment AS customer_category, count(segment) AS number_of_customers
FROM trading_histories
WHERE of_customer
GROUP BY segment
