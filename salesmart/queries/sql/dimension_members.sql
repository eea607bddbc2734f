-- The countries and categories that occur.
-- Uses: gold_dim_customers gold_dim_products
SELECT 'country' AS attribute_name, country AS member_name FROM gold_dim_customers
UNION
SELECT 'category', category FROM gold_dim_products
