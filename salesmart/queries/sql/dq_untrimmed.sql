-- Raw text that starts or ends with a space.
FROM (
    SELECT 'cst_firstname', cst_id::TEXT, cst_firstname FROM crm_cust_info
    UNION ALL SELECT 'cst_lastname', cst_id::TEXT, cst_lastname FROM crm_cust_info
    UNION ALL SELECT 'prd_nm', prd_id::TEXT, prd_nm FROM crm_prd_info
    UNION ALL SELECT 'sls_ord_num', sls_ord_num, sls_ord_num FROM crm_sales_details
    UNION ALL SELECT 'cat', id, cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'subcat', id, subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'maintenance', id, maintenance FROM erp_px_cat_g1v2
) AS texts (check_name, row_ref, raw_value)
WHERE regexp_matches(raw_value, '^ | $')
