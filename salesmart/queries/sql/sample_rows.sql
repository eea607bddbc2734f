-- The first 25 rows of each star schema object, one cell per row.
-- Uses: gold_fact_sales
SELECT 'gold_dim_customers' AS object_name, row_no::INT AS row_no, column_name, cell
FROM (
    SELECT COLUMNS(*)::TEXT
    FROM (SELECT *, row_number() OVER (ORDER BY customer_key) AS row_no FROM gold_dim_customers)
    WHERE row_no <= 25
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'gold_dim_products' AS object_name, row_no::INT AS row_no, column_name, cell
FROM (
    SELECT COLUMNS(*)::TEXT
    FROM (SELECT *, row_number() OVER (ORDER BY product_key) AS row_no FROM gold_dim_products)
    WHERE row_no <= 25
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'gold_fact_sales' AS object_name, row_no::INT AS row_no, column_name, cell
FROM (
    SELECT COLUMNS(*)::TEXT
    FROM (SELECT *, row_number() OVER (
        ORDER BY order_number NULLS FIRST, product_key NULLS FIRST, customer_key NULLS FIRST,
            order_date NULLS FIRST, shipping_date NULLS FIRST, due_date NULLS FIRST,
            sales_amount NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST
    ) AS row_no FROM gold_fact_sales)
    WHERE row_no <= 25
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
