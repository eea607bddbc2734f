-- Per order number, the lines of its latest delivery, or else the stored ones.
-- Uses: cleansed_deliveries silver_crm_sales_details
FROM (
    SELECT * EXCLUDE (dwh_create_date), NULL::DATE AS drop_date FROM silver_crm_sales_details
    UNION ALL
    SELECT * EXCLUDE (file_path) FROM cleansed_deliveries WHERE sls_ord_num <> ''
)
QUALIFY drop_date IS NOT DISTINCT FROM max(drop_date) OVER (PARTITION BY sls_ord_num)
