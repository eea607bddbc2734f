-- Control totals of the star schema.
-- Uses: gold_fact_sales
SELECT
    'gold_fact_sales' AS object_name,
    count(*) AS row_count,
    count(DISTINCT customer_key) AS customer_keys,
    count(DISTINCT product_key) AS product_keys,
    sum(sales_amount)::BIGINT AS sales_total
FROM gold_fact_sales
UNION ALL
SELECT 'gold_dim_customers', count(*), count(*), NULL, NULL FROM gold_dim_customers
UNION ALL
SELECT 'gold_dim_products', count(*), NULL, count(*), NULL FROM gold_dim_products
