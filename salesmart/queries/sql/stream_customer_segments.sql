-- History, spend and segment per buyer id.
-- Uses: silver_crm_sales_details
SELECT
    sls_cust_id AS customer_id,
    min(sls_order_dt) AS first_order_date,
    max(sls_order_dt) AS last_order_date,
    (
        date_diff('month', first_order_date, last_order_date)
        - (day(last_order_date) < day(first_order_date))::INT
    )::INT AS lifespan,
    sum(sls_sales)::BIGINT AS total_sales,
    CASE
        WHEN lifespan < 12 THEN 'New'
        WHEN total_sales > 5000 THEN 'VIP'
        WHEN total_sales <= 5000 THEN 'Regular'
    END AS customer_segment
FROM silver_crm_sales_details
WHERE sls_cust_id <> 0 AND sls_order_dt IS NOT NULL
GROUP BY sls_cust_id
