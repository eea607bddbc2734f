-- After each load, a key has the rows of its newest edition so far. Gold follows from the last.
-- Uses: delivered_crm_cust_info delivered_crm_prd_info delivered_crm_sales_details
-- Uses: delivered_erp_cust_az12 delivered_erp_loc_a101 delivered_erp_px_cat_g1v2
WITH loads AS (
    SELECT
        day,
        (row_number() OVER (ORDER BY day NULLS FIRST) - 1)::INT AS load_no,
        day IS NOT DISTINCT FROM max(day) OVER () AS is_last
    FROM (SELECT drop_date AS day FROM feed_lines UNION SELECT NULL)
),
loaded_customers AS (
    FROM (FROM crm_cust_info UNION ALL BY NAME FROM delivered_crm_cust_info)
    JOIN loads ON drop_date IS NULL OR drop_date <= day
    WHERE cst_id <> 0
    QUALIFY 1 = rank() OVER (
        PARTITION BY load_no, cst_id
        ORDER BY cst_create_date DESC NULLS LAST, drop_date DESC NULLS LAST
    )
),
loaded_products AS (
    FROM (
        FROM crm_prd_info
        UNION ALL BY NAME
        SELECT DISTINCT * FROM delivered_crm_prd_info WHERE prd_id <> 0
    )
    JOIN loads ON drop_date IS NULL OR drop_date <= day
    QUALIFY rank() OVER (PARTITION BY load_no, prd_id ORDER BY drop_date DESC NULLS LAST) = 1
),
loaded_sales AS (
    FROM (
        FROM crm_sales_details
        UNION ALL BY NAME
        FROM delivered_crm_sales_details WHERE sls_ord_num <> ''
    )
    JOIN loads ON drop_date IS NULL OR drop_date <= day
    QUALIFY rank() OVER (PARTITION BY load_no, sls_ord_num ORDER BY drop_date DESC NULLS LAST) = 1
),
loaded_people AS (
    FROM (
        FROM erp_cust_az12
        UNION ALL BY NAME
        FROM delivered_erp_cust_az12 WHERE lower(cid) NOT IN ('', 'nas')
    )
    JOIN loads ON drop_date IS NULL OR drop_date <= day
    QUALIFY 1 = rank() OVER (
        PARTITION BY load_no, regexp_replace(cid, '^nas', '', 'i') ORDER BY drop_date DESC NULLS LAST
    )
),
loaded_places AS (
    FROM (FROM erp_loc_a101 UNION ALL BY NAME FROM delivered_erp_loc_a101 WHERE trim(cid, '-') <> '')
    JOIN loads ON drop_date IS NULL OR drop_date <= day
    QUALIFY 1 = rank() OVER (
        PARTITION BY load_no, replace(cid, '-', '') ORDER BY drop_date DESC NULLS LAST
    )
),
loaded_categories AS (
    FROM (FROM erp_px_cat_g1v2 UNION ALL BY NAME FROM delivered_erp_px_cat_g1v2 WHERE id <> '')
    JOIN loads ON drop_date IS NULL OR drop_date <= day
    QUALIFY rank() OVER (PARTITION BY load_no, id ORDER BY drop_date DESC NULLS LAST) = 1
),
loaded_rows (load_no, object_name, sales) AS (
    SELECT load_no, 'silver_crm_sales_details', sls_sales
    FROM (WITH crm_sales_details AS (FROM loaded_sales) FROM (${silver_crm_sales_details}))
    UNION ALL SELECT load_no, 'silver_crm_cust_info', NULL FROM loaded_customers
    UNION ALL SELECT load_no, 'silver_crm_prd_info', NULL FROM loaded_products
    UNION ALL SELECT load_no, 'silver_erp_cust_az12', NULL FROM loaded_people
    UNION ALL SELECT load_no, 'silver_erp_loc_a101', NULL FROM loaded_places
    UNION ALL SELECT load_no, 'silver_erp_px_cat_g1v2', NULL FROM loaded_categories
),
objects AS (
    SELECT
        load_no,
        unnest([
            'silver_crm_cust_info', 'silver_crm_prd_info', 'silver_crm_sales_details',
            'silver_erp_cust_az12', 'silver_erp_loc_a101', 'silver_erp_px_cat_g1v2'
        ]) AS object_name
    FROM loads
)
SELECT load_no, object_name, count(loaded_rows.load_no) AS row_count, sum(sales)::BIGINT AS sales_total
FROM objects
LEFT JOIN loaded_rows USING (load_no, object_name)
GROUP BY ALL
UNION ALL
SELECT (SELECT max(load_no) FROM loads), *
FROM (
    WITH crm_cust_info AS (FROM loaded_customers WHERE is_last),
    crm_prd_info AS (FROM loaded_products WHERE is_last),
    crm_sales_details AS (FROM loaded_sales WHERE is_last),
    erp_cust_az12 AS (FROM loaded_people WHERE is_last),
    erp_loc_a101 AS (FROM loaded_places WHERE is_last),
    erp_px_cat_g1v2 AS (FROM loaded_categories WHERE is_last)
    FROM (${upper_layer_totals})
)
WHERE object_name LIKE 'gold%'
