-- The revenue of the known products of each category.
-- Uses: described_sales
SELECT category, sum(sales_amount)::BIGINT AS revenue_by_category
FROM (
    SELECT category, sales_amount FROM described_sales WHERE product_key IS NOT NULL
    UNION ALL
    SELECT category, NULL FROM gold_dim_products
)
GROUP BY ALL
