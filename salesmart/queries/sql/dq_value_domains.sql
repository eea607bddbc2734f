-- Rows per raw value of each coded column.
SELECT column_name, raw_value, count(*) AS row_count
FROM (
    SELECT 'cst_gndr', cst_gndr FROM crm_cust_info
    UNION ALL SELECT 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'cntry', cntry FROM erp_loc_a101
    UNION ALL SELECT 'cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'subcat', subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'maintenance', maintenance FROM erp_px_cat_g1v2
) AS codes (column_name, raw_value)
GROUP BY ALL
