-- The three customer keys with the fewest numbered lines.
-- Uses: described_sales
SELECT customer_key, full_name, (row_number() OVER quietest_first)::INT AS rank_customers
FROM described_sales
GROUP BY customer_key, full_name
WINDOW quietest_first AS (ORDER BY count(order_number), customer_key NULLS FIRST)
QUALIFY rank_customers <= 3
