-- The combinations of category, subcategory and name.
-- Uses: gold_dim_products
SELECT category, subcategory, product_name FROM gold_dim_products GROUP BY ALL
