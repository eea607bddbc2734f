-- Each month with the figures of all months up to it in its year.
-- Uses: gold_fact_sales
WITH periods AS (
    SELECT
        date_trunc('month', order_date)::DATE AS period,
        sum(sales_amount) AS total,
        avg(sales_amount) AS mean
    FROM gold_fact_sales
    GROUP BY ALL
)
SELECT
    present.period::TEXT AS month_bucket,
    present.total::BIGINT AS total_sales_per_month,
    present.mean AS avg_sales_per_month,
    sum(earlier.total)::BIGINT AS running_total_sales,
    avg(earlier.mean) AS moving_average_sales
FROM periods AS present
JOIN periods AS earlier
    ON earlier.period <= present.period AND year(earlier.period) = year(present.period)
GROUP BY ALL
