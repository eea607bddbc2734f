-- Customer keys by their segments at the start and at the end of 2025.
-- Uses: gold_fact_sales
WITH states AS (
    SELECT
        customer_key,
        next_year,
        date_diff('month', min(order_date), max(order_date))
            - (day(max(order_date)) < day(min(order_date)))::INT AS lifespan,
        CASE
            WHEN lifespan < 12 THEN 'New'
            WHEN sum(sales_amount) > 5000 THEN 'VIP'
            WHEN sum(sales_amount) <= 5000 THEN 'Regular'
            ELSE 'n/a'
        END AS segment
    FROM gold_fact_sales
    JOIN (VALUES (2025), (2026)) AS cutoffs (next_year) ON year(order_date) < next_year
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key, next_year
)
SELECT
    coalesce(earlier.segment, 'Absent') AS segment_before,
    later.segment AS segment_after,
    count(*) AS number_of_customers
FROM (FROM states WHERE next_year = 2026) AS later
LEFT JOIN (FROM states WHERE next_year = 2025) AS earlier USING (customer_key)
GROUP BY ALL
