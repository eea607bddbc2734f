-- Earning products by revenue, with running totals.
-- Uses: described_sales
SELECT
    *,
    row_number() OVER best_first AS revenue_rank,
    (sum(total_sales) OVER best_first)::BIGINT AS running_sales,
    running_sales / sum(total_sales) OVER () AS running_share
FROM (
    SELECT product_key, product_name, sum(sales_amount)::BIGINT AS total_sales
    FROM described_sales
    GROUP BY ALL
)
WHERE product_key IS NOT NULL AND total_sales > 0
WINDOW best_first AS (ORDER BY total_sales DESC, product_key)
