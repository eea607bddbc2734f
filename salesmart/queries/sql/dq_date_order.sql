-- Raw pairs of dates in the wrong order.
FROM (
    SELECT 'start_after_end', prd_id::TEXT, prd_start_dt::TEXT, prd_end_dt::TEXT
    FROM crm_prd_info WHERE prd_start_dt > prd_end_dt
    UNION ALL
    SELECT 'order_after_ship', sls_ord_num, sls_order_dt::TEXT, sls_ship_dt::TEXT
    FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt
    UNION ALL
    SELECT 'order_after_due', sls_ord_num, sls_order_dt::TEXT, sls_due_dt::TEXT
    FROM crm_sales_details WHERE sls_order_dt > sls_due_dt
) AS findings (check_name, row_ref, first_date, second_date)
