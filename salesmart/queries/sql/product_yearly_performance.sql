-- Each product's years against its mean and its previous year.
-- Uses: described_sales
SELECT
    product_key,
    period::TEXT AS year_bucket,
    product_name,
    total AS total_sales_per_product_per_year,
    mean AS avg_sales,
    total - mean AS avg_comparision,
    if(total > mean, 'Above_average', if(total < mean, 'Below_average', 'No change'))
        AS average_change,
    previous AS py_sales,
    total - previous AS py_comparision,
    if(total > previous, 'Increase', if(total < previous, 'Decrease', 'No change')) AS py_change
FROM (
    SELECT
        product_key,
        product_name,
        make_date(year(order_date), 1, 1) AS period,
        sum(sales_amount)::BIGINT AS total,
        avg(total) OVER product AS mean,
        lag(total) OVER (product ORDER BY period) AS previous
    FROM described_sales
    GROUP BY product_key, product_name, period
    HAVING period IS NOT NULL
    WINDOW product AS (PARTITION BY product_key)
)
