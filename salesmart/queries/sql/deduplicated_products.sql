-- The most complete, then the last, dimension row of each number, numbered afresh.
-- Uses: gold_dim_products
SELECT * REPLACE (row_number() OVER (ORDER BY product_key) AS product_key)
FROM (
    FROM gold_dim_products
    WHERE product_number IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_number
        ORDER BY
            len(list_filter(
                [product_number, product_id::TEXT, product_name, category_id, category, subcategory,
                    maintenance, cost::TEXT, product_line, start_date::TEXT],
                lambda cell: cell NOT IN ('', 'n/a')
            )) DESC,
            product_key DESC
    )
)
