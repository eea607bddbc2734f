-- Order lines with real dates and repaired measures.
-- Uses: priced_sales
SELECT
    * EXCLUDE (exact_price, exact_sales) REPLACE (
        try_strptime(regexp_extract(sls_order_dt::TEXT, '^\d{8}$'), '%Y%m%d')::DATE AS sls_order_dt,
        try_strptime(regexp_extract(sls_ship_dt::TEXT, '^\d{8}$'), '%Y%m%d')::DATE AS sls_ship_dt,
        try_strptime(regexp_extract(sls_due_dt::TEXT, '^\d{8}$'), '%Y%m%d')::DATE AS sls_due_dt,
        exact_sales AS sls_sales,
        if(sls_quantity = 0, NULL, sls_quantity) AS sls_quantity,
        round(exact_price)::BIGINT AS sls_price
    ),
    TIMESTAMP '2026-01-15' AS dwh_create_date
FROM priced_sales
