-- Active customers and revenue by first month and months since.
-- Uses: silver_crm_sales_details
WITH lines AS (
    SELECT
        *,
        date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM silver_crm_sales_details
    WHERE sls_cust_id <> 0 AND sls_order_dt IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, sls_order_dt)::INT AS months_since,
    count(DISTINCT sls_cust_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    sum(sls_sales)::BIGINT AS total_sales
FROM lines
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
