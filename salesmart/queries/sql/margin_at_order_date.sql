-- Yearly margins, with each line looking its own version up.
-- Uses: silver_crm_sales_details silver_crm_prd_info
SELECT
    sls_prd_key AS product_number,
    year(sls_order_dt)::INT AS order_year,
    count(*) AS line_count,
    count(line_cost + sls_sales) AS costed_lines,
    coalesce(sum(sls_sales) FILTER (line_cost IS NOT NULL), 0)::BIGINT AS revenue,
    coalesce(sum(line_cost) FILTER (sls_sales IS NOT NULL), 0)::BIGINT AS total_cost,
    revenue - total_cost AS margin
FROM (
    SELECT *, sls_quantity::HUGEINT * (
        SELECT prd_cost
        FROM silver_crm_prd_info
        WHERE prd_key = sls_prd_key
            AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, sls_order_dt)
        ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC NULLS LAST
        LIMIT 1
    ) AS line_cost
    FROM silver_crm_sales_details
    WHERE sls_order_dt IS NOT NULL
)
GROUP BY product_number, order_year
