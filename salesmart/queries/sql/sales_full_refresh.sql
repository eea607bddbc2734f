-- What each of the three snapshots holds.
-- Uses: bronze_crm_sales_details
SELECT
    1 AS load_no,
    count(*) AS row_count,
    count(DISTINCT sls_ord_num) AS order_numbers,
    sum(sls_sales)::BIGINT AS total_sales
FROM crm_sales_details
UNION ALL
SELECT unnest([2, 3]), count(*), count(DISTINCT sls_ord_num), sum(sls_sales)::BIGINT
FROM bronze_crm_sales_details
