-- Keys of products and categories that the other side never uses.
-- Uses: silver_crm_prd_info
FROM (
    SELECT 'unknown_category', prd_id, cat_id
    FROM silver_crm_prd_info ANTI JOIN erp_px_cat_g1v2 ON id = cat_id
    UNION ALL
    SELECT 'never_sold', prd_id, prd_key
    FROM silver_crm_prd_info ANTI JOIN crm_sales_details ON sls_prd_key = prd_key
    UNION ALL
    SELECT 'unused_category', NULL, id
    FROM erp_px_cat_g1v2 ANTI JOIN silver_crm_prd_info ON cat_id = id
) AS findings (check_name, prd_id, unmatched_key)
WHERE unmatched_key IS NOT NULL
