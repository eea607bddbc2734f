-- Each category's share of revenue, from its whole parts per million.
-- Uses: described_sales
SELECT
    category,
    part::BIGINT AS total_sales_per_category,
    if(ppm > 0 AND sign(part) <> sign(whole), '-', '')
        || ppm // 10000 || '.' || lpad((ppm % 10000)::TEXT, 4, '0') || '%' AS category_percentage
FROM (
    SELECT
        category,
        sum(sales_amount) AS part,
        nullif(sum(part) OVER (), 0) AS whole,
        (abs(part) * 2000000 // abs(whole) + 1) // 2 AS ppm
    FROM described_sales
    GROUP BY category
)
