-- Per natural key, its revenue after the join less that before it.
-- Uses: gold_fact_sales
SELECT
    check_name,
    key_value,
    count(DISTINCT surrogate) AS dimension_rows,
    count(*) // dimension_rows AS sales_lines,
    coalesce(sum(sls_sales) - sum(sls_sales) // dimension_rows, 0)::BIGINT AS excess_sales
FROM (
    SELECT 'customer_id', customer_id::TEXT, customer_key, sls_sales
    FROM silver_crm_sales_details JOIN gold_dim_customers ON customer_id = sls_cust_id
    UNION ALL
    SELECT 'product_number', product_number, product_key, sls_sales
    FROM silver_crm_sales_details JOIN gold_dim_products ON product_number = sls_prd_key
) AS joined (check_name, key_value, surrogate, sls_sales)
GROUP BY check_name, key_value
HAVING dimension_rows > 1
