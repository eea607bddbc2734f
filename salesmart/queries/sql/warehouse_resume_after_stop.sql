-- The totals of an uninterrupted load, and the attempt in which each object is due.
-- Uses: upper_layer_totals
SELECT
    object_name,
    if(object_name IN ('silver_crm_cust_info', 'silver_crm_prd_info'), 1, 2) AS completed_in,
    row_count,
    sales_total
FROM upper_layer_totals
