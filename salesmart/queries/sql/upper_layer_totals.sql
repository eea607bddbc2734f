-- Control totals of every silver and gold object.
-- Uses: silver_crm_cust_info silver_crm_prd_info silver_crm_sales_details silver_erp_cust_az12
-- Uses: silver_erp_loc_a101 silver_erp_px_cat_g1v2 gold_report_customers gold_report_products
FROM (
    SELECT 'silver_crm_cust_info', count(*), NULL FROM silver_crm_cust_info
    UNION ALL
    SELECT 'silver_crm_prd_info', count(*), NULL FROM silver_crm_prd_info
    UNION ALL
    SELECT 'silver_crm_sales_details', count(*), sum(sls_sales)::BIGINT
    FROM silver_crm_sales_details
    UNION ALL
    SELECT 'silver_erp_cust_az12', count(*), NULL FROM silver_erp_cust_az12
    UNION ALL
    SELECT 'silver_erp_loc_a101', count(*), NULL FROM silver_erp_loc_a101
    UNION ALL
    SELECT 'silver_erp_px_cat_g1v2', count(*), NULL FROM silver_erp_px_cat_g1v2
    UNION ALL
    SELECT 'gold_dim_customers', count(*), NULL FROM gold_dim_customers
    UNION ALL
    SELECT 'gold_dim_products', count(*), NULL FROM gold_dim_products
    UNION ALL
    SELECT 'gold_fact_sales', count(*), sum(sales_amount)::BIGINT FROM gold_fact_sales
    UNION ALL
    SELECT 'gold_report_customers', count(*), sum(total_sales)::BIGINT FROM gold_report_customers
    UNION ALL
    SELECT 'gold_report_products', count(*), sum(total_sales)::BIGINT FROM gold_report_products
) AS totals (object_name, row_count, sales_total)
