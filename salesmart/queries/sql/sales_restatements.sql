-- A line enters on its own day and leaves on the next day that delivers its order.
-- Uses: cleansed_deliveries silver_crm_sales_details
WITH lines AS (
    SELECT sls_ord_num, date_trunc('month', sls_order_dt)::DATE AS order_month, sls_sales, drop_date
    FROM (
        FROM silver_crm_sales_details
        UNION ALL BY NAME
        FROM cleansed_deliveries WHERE sls_ord_num <> ''
    )
),
stays AS (
    SELECT
        *,
        rank() OVER editions = 1 AS is_new,
        min(drop_date) OVER (editions GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS left_on
    FROM lines
    WINDOW editions AS (PARTITION BY sls_ord_num ORDER BY drop_date NULLS FIRST)
),
moves AS (
    SELECT drop_date, order_month, true AS enters, is_new, sls_sales AS amount FROM stays
    UNION ALL
    SELECT left_on, order_month, false, false, -sls_sales FROM stays WHERE left_on IS NOT NULL
),
days AS (
    SELECT
        drop_date,
        order_month,
        count(*) FILTER (enters) AS lines_added,
        count(*) FILTER (NOT enters) AS lines_removed,
        coalesce(sum(amount) FILTER (is_new), 0)::BIGINT AS new_order_sales,
        coalesce(sum(amount) FILTER (NOT is_new), 0)::BIGINT AS correction_sales,
        sum(coalesce(sum(amount), 0)) OVER month::BIGINT AS sales_after
    FROM moves
    GROUP BY drop_date, order_month
    WINDOW month AS (PARTITION BY order_month ORDER BY drop_date NULLS FIRST)
)
SELECT
    drop_date,
    order_month,
    lines_added,
    lines_removed,
    sales_after - new_order_sales - correction_sales AS sales_before,
    new_order_sales,
    correction_sales,
    sales_after
FROM days
WHERE drop_date IS NOT NULL
