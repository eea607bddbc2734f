-- Revenue and buyers per month.
-- Uses: gold_fact_sales
SELECT
    month(order_date)::INT AS order_month,
    sum(sales_amount)::BIGINT AS total_sales_per_month,
    count(DISTINCT customer_key) AS customers_per_month
FROM gold_fact_sales
GROUP BY order_month
HAVING order_month IS NOT NULL
