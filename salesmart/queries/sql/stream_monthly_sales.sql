-- Totals and faults per order month.
-- Uses: faulty_sales
SELECT
    date_trunc('month', try_strptime(regexp_extract(sls_order_dt::TEXT, '^\d{8}$'), '%Y%m%d'))::DATE
        AS order_month,
    count(*) AS line_count,
    sum(exact_sales)::BIGINT AS total_sales,
    (sum(sls_quantity) FILTER (sls_quantity <> 0))::BIGINT AS total_quantity,
    count(*) FILTER (faulty) AS faulty_lines
FROM faulty_sales
GROUP BY ALL
