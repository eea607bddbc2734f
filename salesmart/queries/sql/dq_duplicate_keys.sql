-- Values that repeat in the key columns of the star schema.
-- Uses: gold_fact_sales
SELECT check_name, key_value, count(*) AS cnt
FROM (
    SELECT 'customer_key', customer_key::TEXT FROM gold_dim_customers
    UNION ALL SELECT 'customer_id', customer_id::TEXT FROM gold_dim_customers
    UNION ALL SELECT 'product_key', product_key::TEXT FROM gold_dim_products
    UNION ALL SELECT 'product_number', product_number FROM gold_dim_products
    UNION ALL SELECT 'order_number', order_number FROM gold_fact_sales
) AS keys (check_name, key_value)
GROUP BY ALL
HAVING cnt > 1
