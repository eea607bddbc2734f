-- Open product versions with their categories, numbered by start and number.
-- Uses: current_product_versions
SELECT
    row_number() OVER (
        ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
            product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
            subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line
    ) AS product_key,
    *
FROM (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat,
        maintenance, prd_cost, prd_line, prd_start_dt
    FROM current_product_versions
    LEFT JOIN erp_px_cat_g1v2 ON id = cat_id
) AS members (
    product_id, product_number, product_name, category_id, category, subcategory,
    maintenance, cost, product_line, start_date
)
