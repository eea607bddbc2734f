-- Fact rows with all attributes of their customer and product.
-- Uses: gold_fact_sales
SELECT *, first_name || ' ' || last_name AS full_name
FROM gold_fact_sales
LEFT JOIN gold_dim_customers USING (customer_key)
LEFT JOIN gold_dim_products USING (product_key)
