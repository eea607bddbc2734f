-- Fact rows without a row in either dimension.
-- Uses: gold_fact_sales
FROM (
    SELECT
        *,
        (customer_key IN (SELECT customer_key FROM gold_dim_customers)) IS NOT TRUE
            AS missing_customer,
        (product_key IN (SELECT product_key FROM gold_dim_products)) IS NOT TRUE AS missing_product
    FROM gold_fact_sales
)
WHERE missing_customer OR missing_product
