-- Dimension rows and their mean cost per category.
-- Uses: gold_dim_products
SELECT category, count(*) AS number_of_products, avg(cost) AS average_cost_by_category
FROM gold_dim_products
GROUP BY ALL
