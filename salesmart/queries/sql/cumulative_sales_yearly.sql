-- Each year with the figures of all years up to it.
-- Uses: gold_fact_sales
WITH periods AS (
    SELECT
        date_trunc('year', order_date)::DATE AS period,
        sum(sales_amount) AS total,
        avg(sales_amount) AS mean
    FROM gold_fact_sales
    GROUP BY ALL
)
SELECT
    present.period::TEXT AS year_bucket,
    present.total::BIGINT AS total_sales_per_year,
    present.mean AS avg_sales_per_year,
    sum(earlier.total)::BIGINT AS running_total_sales,
    avg(earlier.mean) AS moving_average_sales
FROM periods AS present
JOIN periods AS earlier
    ON earlier.period <= present.period
GROUP BY ALL
