-- Findings and verdict per check of the raw feeds.
-- Uses: dq_primary_key dq_untrimmed dq_invalid_measures dq_missing_values dq_date_order
-- Uses: dq_invalid_int_dates dq_out_of_range dq_orphans dq_key_coverage dq_sales_equation
SELECT
    check_query,
    check_name,
    count(found.check_name) AS findings,
    if(
        (check_query, check_name) = ('dq_primary_key', 'sls_ord_num'),
        'info',
        if(findings = 0, 'pass', 'fail')
    ) AS status
FROM (
    SELECT check_query, unnest(string_split(names, ' ')) AS check_name
    FROM (
        VALUES
            ('dq_primary_key', 'cst_id prd_id sls_ord_num'),
            ('dq_untrimmed', 'cst_firstname cst_lastname prd_nm sls_ord_num'),
            ('dq_untrimmed', 'cat subcat maintenance'),
            ('dq_invalid_measures', 'prd_cost sls_quantity sls_price sls_sales'),
            ('dq_missing_values', 'all'),
            ('dq_date_order', 'start_after_end order_after_ship order_after_due'),
            ('dq_invalid_int_dates', 'order_not_positive ship_not_positive due_not_positive'),
            ('dq_invalid_int_dates', 'order_malformed'),
            ('dq_out_of_range', 'sls_order_dt bdate'),
            ('dq_orphans', 'sales_product sales_customer demographics_customer location_customer'),
            ('dq_key_coverage', 'unknown_category never_sold unused_category'),
            ('dq_sales_equation', 'all')
    ) AS suite (check_query, names)
)
LEFT JOIN (
    SELECT 'dq_primary_key', check_name FROM dq_primary_key
    UNION ALL SELECT 'dq_untrimmed', check_name FROM dq_untrimmed
    UNION ALL SELECT 'dq_invalid_measures', check_name FROM dq_invalid_measures
    UNION ALL SELECT 'dq_missing_values', 'all' FROM dq_missing_values
    UNION ALL SELECT 'dq_date_order', check_name FROM dq_date_order
    UNION ALL SELECT 'dq_invalid_int_dates', check_name FROM dq_invalid_int_dates
    UNION ALL SELECT 'dq_out_of_range', check_name FROM dq_out_of_range
    UNION ALL SELECT 'dq_orphans', check_name FROM dq_orphans
    UNION ALL SELECT 'dq_key_coverage', check_name FROM dq_key_coverage
    UNION ALL SELECT 'dq_sales_equation', 'all' FROM dq_sales_equation
) AS found (check_query, check_name) USING (check_query, check_name)
GROUP BY check_query, check_name
