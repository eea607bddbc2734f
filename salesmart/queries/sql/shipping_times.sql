-- Days from order to shipment per order month.
-- Uses: silver_crm_sales_details
SELECT
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    count(*) AS line_count,
    count(*) FILTER (waited >= 0) AS shipped_lines,
    avg(waited) FILTER (waited >= 0) AS avg_days_to_ship,
    (max(waited) FILTER (waited >= 0))::INT AS max_days_to_ship,
    count(*) FILTER (waited >= 0 AND sls_ship_dt > sls_due_dt) AS shipped_after_due
FROM (SELECT *, sls_ship_dt - sls_order_dt AS waited FROM silver_crm_sales_details)
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
