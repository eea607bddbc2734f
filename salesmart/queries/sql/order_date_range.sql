-- The span of the order dates.
-- Uses: silver_crm_sales_details
SELECT
    earliest AS first_order_date,
    latest AS last_order_date,
    (span // 12)::INT AS years_of_sales,
    span::INT AS months_of_sales
FROM (
    SELECT
        min(sls_order_dt) AS earliest,
        max(sls_order_dt) AS latest,
        date_diff('month', earliest, latest) - (day(latest) < day(earliest))::INT AS span
    FROM silver_crm_sales_details
)
