-- Revenue and buyers per year.
-- Uses: gold_fact_sales
SELECT
    year(order_date)::INT AS order_year,
    sum(sales_amount)::BIGINT AS total_sales_per_year,
    count(DISTINCT customer_key) AS customers_per_year
FROM gold_fact_sales
GROUP BY order_year
HAVING order_year IS NOT NULL
