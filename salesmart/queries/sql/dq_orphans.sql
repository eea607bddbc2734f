-- Raw links to a product or customer that silver lacks.
-- Uses: silver_crm_cust_info silver_crm_prd_info
FROM (
    SELECT 'sales_product', sls_ord_num, sls_prd_key FROM crm_sales_details
    UNION ALL SELECT 'sales_customer', sls_ord_num, sls_cust_id::TEXT FROM crm_sales_details
    UNION ALL SELECT 'location_customer', cid, translate(cid, '-', '') FROM erp_loc_a101
    UNION ALL
    SELECT 'demographics_customer', cid, regexp_replace(cid, '^[Nn][Aa][Ss]', '') FROM erp_cust_az12
) AS links (check_name, row_ref, missing_key)
ANTI JOIN (
    SELECT 'sales_product', prd_key FROM silver_crm_prd_info
    UNION SELECT 'sales_customer', cst_id::TEXT FROM silver_crm_cust_info
    UNION SELECT 'location_customer', cst_key FROM silver_crm_cust_info
    UNION SELECT 'demographics_customer', cst_key FROM silver_crm_cust_info
) AS targets (check_name, missing_key) USING (check_name, missing_key)
WHERE missing_key IS NOT NULL
