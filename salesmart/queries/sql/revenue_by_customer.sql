-- The revenue of each customer key.
-- Uses: described_sales
SELECT customer_key, full_name, sum(sales_amount)::BIGINT AS revenue_by_customer
FROM described_sales
GROUP BY ALL
