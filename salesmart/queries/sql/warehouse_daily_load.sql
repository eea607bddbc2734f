-- Control totals of all layers, with the delivered files standing in for the extracts.
-- Uses: bronze_crm_cust_info bronze_crm_prd_info bronze_crm_sales_details bronze_erp_cust_az12
-- Uses: bronze_erp_loc_a101 bronze_erp_px_cat_g1v2
WITH crm_cust_info AS (FROM bronze_crm_cust_info),
crm_prd_info AS (FROM bronze_crm_prd_info),
crm_sales_details AS (FROM bronze_crm_sales_details),
erp_cust_az12 AS (FROM bronze_erp_cust_az12),
erp_loc_a101 AS (FROM bronze_erp_loc_a101),
erp_px_cat_g1v2 AS (FROM bronze_erp_px_cat_g1v2)
SELECT object_name, split_part(object_name, '_', 1) AS layer, row_count, sales_total
FROM (
    SELECT 'bronze_crm_cust_info', count(*), NULL FROM bronze_crm_cust_info
    UNION ALL
    SELECT 'bronze_crm_prd_info', count(*), NULL FROM bronze_crm_prd_info
    UNION ALL
    SELECT 'bronze_crm_sales_details', count(*), sum(sls_sales)::BIGINT
    FROM bronze_crm_sales_details
    UNION ALL
    SELECT 'bronze_erp_cust_az12', count(*), NULL FROM bronze_erp_cust_az12
    UNION ALL
    SELECT 'bronze_erp_loc_a101', count(*), NULL FROM bronze_erp_loc_a101
    UNION ALL
    SELECT 'bronze_erp_px_cat_g1v2', count(*), NULL FROM bronze_erp_px_cat_g1v2
    UNION ALL
    FROM (${upper_layer_totals})
) AS totals (object_name, row_count, sales_total)
