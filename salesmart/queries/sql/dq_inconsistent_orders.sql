-- Orders with more than one customer or order date.
SELECT
    sls_ord_num,
    count(*) AS line_count,
    count(DISTINCT nullif(sls_cust_id, 0)) > 1 AS several_customers,
    count(DISTINCT nullif(sls_order_dt, 0)) > 1 AS several_order_dates
FROM crm_sales_details
WHERE sls_ord_num <> ''
GROUP BY sls_ord_num
HAVING several_customers OR several_order_dates
