-- Raw measures that are missing or below their least allowed value.
SELECT check_name, row_ref, raw_value
FROM (
    SELECT 'prd_cost', prd_id::TEXT, prd_cost, 0 FROM crm_prd_info
    UNION ALL SELECT 'sls_quantity', sls_ord_num, sls_quantity, 1 FROM crm_sales_details
    UNION ALL SELECT 'sls_price', sls_ord_num, sls_price, 1 FROM crm_sales_details
    UNION ALL SELECT 'sls_sales', sls_ord_num, sls_sales, 1 FROM crm_sales_details
) AS measures (check_name, row_ref, raw_value, least_allowed)
WHERE (raw_value >= least_allowed) IS NOT TRUE
