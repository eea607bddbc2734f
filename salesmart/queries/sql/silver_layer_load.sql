-- Rows in, rows out and distinct keys per silver table.
-- Uses: silver_crm_cust_info silver_crm_prd_info silver_crm_sales_details silver_erp_cust_az12
-- Uses: silver_erp_loc_a101 silver_erp_px_cat_g1v2
FROM (
    SELECT 'silver_crm_cust_info', (SELECT count(*) FROM crm_cust_info),
        count(*), count(DISTINCT cst_id)
    FROM silver_crm_cust_info
    UNION ALL
    SELECT 'silver_crm_prd_info', (SELECT count(*) FROM crm_prd_info),
        count(*), count(DISTINCT prd_key)
    FROM silver_crm_prd_info
    UNION ALL
    SELECT 'silver_crm_sales_details', (SELECT count(*) FROM crm_sales_details),
        count(*), count(DISTINCT sls_ord_num)
    FROM silver_crm_sales_details
    UNION ALL
    SELECT 'silver_erp_cust_az12', (SELECT count(*) FROM erp_cust_az12),
        count(*), count(DISTINCT cid)
    FROM silver_erp_cust_az12
    UNION ALL
    SELECT 'silver_erp_loc_a101', (SELECT count(*) FROM erp_loc_a101),
        count(*), count(DISTINCT cid)
    FROM silver_erp_loc_a101
    UNION ALL
    SELECT 'silver_erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2),
        count(*), count(DISTINCT id)
    FROM silver_erp_px_cat_g1v2
) AS sizes (table_name, rows_read, rows_written, distinct_keys)
