-- Raw lines whose amount is not what quantity and price give.
SELECT
    sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price,
    sls_quantity::BIGINT * sls_price AS expected_sales
FROM crm_sales_details
WHERE sls_sales <> expected_sales
