-- Implausible raw order dates, and the distinct implausible birth dates.
SELECT 'sls_order_dt' AS check_name, sls_ord_num, nullif(sls_order_dt::TEXT, '0') AS raw_value
FROM crm_sales_details
WHERE sls_order_dt NOT BETWEEN 19000101 AND 20500101
UNION ALL
SELECT DISTINCT 'bdate', NULL, bdate::TEXT
FROM erp_cust_az12
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2026-01-15'
