-- Cleansed lines that have any fault, with all their faults.
-- Uses: silver_crm_sales_details silver_crm_prd_info silver_crm_cust_info
FROM (
    SELECT * EXCLUDE (dwh_create_date), concat_ws(
        ',',
        if(sls_order_dt BETWEEN DATE '1900-01-01' AND DATE '2050-01-01', NULL, 'bad_order_date'),
        if(sls_ship_dt < sls_order_dt OR sls_due_dt < sls_order_dt, 'date_order', NULL),
        if(sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0, NULL, 'bad_measure'),
        if(sls_prd_key IN (SELECT prd_key FROM silver_crm_prd_info), NULL, 'unknown_product'),
        if(sls_cust_id IN (SELECT cst_id FROM silver_crm_cust_info), NULL, 'unknown_customer')
    ) AS reasons
    FROM silver_crm_sales_details
)
WHERE reasons <> ''
