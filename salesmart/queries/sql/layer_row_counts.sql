-- The size of each bronze table, silver table and star schema object.
-- Uses: upper_layer_totals
SELECT object_name AS table_name, row_count
FROM upper_layer_totals
WHERE NOT starts_with(object_name, 'gold_report')
UNION ALL SELECT 'bronze_crm_cust_info', count(*) FROM crm_cust_info
UNION ALL SELECT 'bronze_crm_prd_info', count(*) FROM crm_prd_info
UNION ALL SELECT 'bronze_crm_sales_details', count(*) FROM crm_sales_details
UNION ALL SELECT 'bronze_erp_cust_az12', count(*) FROM erp_cust_az12
UNION ALL SELECT 'bronze_erp_loc_a101', count(*) FROM erp_loc_a101
UNION ALL SELECT 'bronze_erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
