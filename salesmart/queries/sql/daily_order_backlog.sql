-- Every day on which something happens is checked against every line; quiet days repeat the last.
-- Uses: silver_crm_sales_details
WITH lines AS (FROM silver_crm_sales_details WHERE sls_ship_dt >= sls_order_dt),
busy_days AS (SELECT sls_order_dt AS day FROM lines UNION SELECT sls_ship_dt FROM lines),
states AS (
    SELECT
        day,
        count(*) FILTER (sls_order_dt = day) AS ordered,
        count(*) FILTER (sls_ship_dt = day) AS shipped,
        count(*) FILTER (sls_ship_dt > day) AS open_lines,
        count(DISTINCT nullif(sls_ord_num, '')) FILTER (sls_ship_dt > day) AS open_orders,
        coalesce(sum(sls_sales) FILTER (sls_ship_dt > day), 0)::BIGINT AS open_sales
    FROM busy_days JOIN lines ON day BETWEEN sls_order_dt AND sls_ship_dt
    GROUP BY day
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM busy_days
)
SELECT
    snapshot_date,
    if(day = snapshot_date, ordered, 0) AS ordered_lines,
    if(day = snapshot_date, shipped, 0) AS shipped_lines,
    open_lines,
    open_orders,
    open_sales
FROM calendar ASOF JOIN states ON snapshot_date >= day
