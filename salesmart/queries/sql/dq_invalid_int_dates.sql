-- Raw sales dates that are not positive or not eight digits long.
FROM (
    SELECT 'order_not_positive', sls_ord_num, sls_order_dt
    FROM crm_sales_details WHERE sls_order_dt < 1
    UNION ALL
    SELECT 'ship_not_positive', sls_ord_num, sls_ship_dt
    FROM crm_sales_details WHERE sls_ship_dt < 1
    UNION ALL
    SELECT 'due_not_positive', sls_ord_num, sls_due_dt
    FROM crm_sales_details WHERE sls_due_dt < 1
    UNION ALL
    SELECT 'order_malformed', sls_ord_num, nullif(sls_order_dt, 0)
    FROM crm_sales_details WHERE NOT regexp_full_match(sls_order_dt::TEXT, '\d{8}')
) AS findings (check_name, sls_ord_num, raw_value)
