-- The five product names at either end of the revenue ranking.
-- Uses: described_sales
SELECT ranking, rank_products::INT AS rank_products, product_name, revenue AS revenue_by_product
FROM (
    SELECT
        product_name,
        sum(sales_amount)::BIGINT AS revenue,
        row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name NULLS FIRST) AS top,
        row_number() OVER (ORDER BY revenue NULLS FIRST, product_name NULLS FIRST) AS bottom
    FROM described_sales
    GROUP BY product_name
) UNPIVOT (rank_products FOR ranking IN (top, bottom))
WHERE rank_products <= 5
