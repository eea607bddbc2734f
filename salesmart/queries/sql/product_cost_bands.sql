-- Dimension rows per band of cost.
-- Uses: gold_dim_products
SELECT
    CASE
        WHEN cost > 1000 OR cost IS NULL THEN 'Above 1000'
        WHEN cost > 500 THEN '500-1000'
        WHEN cost >= 100 THEN '100-500'
        ELSE 'Below 100'
    END AS cost_range,
    count(*) AS number_of_products
FROM gold_dim_products
GROUP BY ALL
