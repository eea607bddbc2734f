-- Lines over ten times their product's median quantity, or off its median price by that factor.
-- Uses: silver_crm_sales_details
SELECT
    sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, sls_quantity, sls_price,
    median(abs(sls_quantity::DOUBLE)) OVER product AS median_quantity,
    median(abs(sls_price::DOUBLE)) OVER product AS median_price,
    abs(sls_quantity::DOUBLE) > 10 * median_quantity AS odd_quantity,
    abs(sls_price) > 10 * median_price OR 10 * abs(sls_price) < median_price AS odd_price
FROM silver_crm_sales_details
WHERE sls_prd_key IS NOT NULL AND sls_quantity <> 0 AND sls_price <> 0
WINDOW product AS (PARTITION BY sls_prd_key)
QUALIFY odd_quantity OR odd_price
