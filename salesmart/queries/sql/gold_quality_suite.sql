-- Findings and verdict per check of the star schema.
-- Uses: dq_null_fact_keys dq_missing_dimensions dq_duplicate_keys
SELECT
    *, if(check_name = 'duplicate_order_number', 'info', if(findings = 0, 'pass', 'fail')) AS status
FROM (
    SELECT 'null_fact_keys', count(*) FROM dq_null_fact_keys
    UNION ALL SELECT 'missing_customer', count(*) FROM dq_missing_dimensions WHERE missing_customer
    UNION ALL SELECT 'missing_product', count(*) FROM dq_missing_dimensions WHERE missing_product
    UNION ALL
    SELECT 'duplicate_' || check_name, count(cnt)
    FROM unnest(['customer_key', 'customer_id', 'product_key', 'product_number', 'order_number'])
        AS keys (check_name)
    LEFT JOIN dq_duplicate_keys USING (check_name)
    GROUP BY check_name
) AS counts (check_name, findings)
