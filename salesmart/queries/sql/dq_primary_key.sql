-- Raw keys that repeat or are null.
SELECT check_name, key_value, count(*) AS has_duplicates
FROM (
    SELECT 'cst_id', cst_id::TEXT FROM crm_cust_info
    UNION ALL SELECT 'prd_id', prd_id::TEXT FROM crm_prd_info
    UNION ALL SELECT 'sls_ord_num', sls_ord_num FROM crm_sales_details
) AS keys (check_name, key_value)
GROUP BY ALL
HAVING count(key_value) <> 1
