-- The trading history of each customer key.
-- Uses: trading_histories aged_customers
SELECT
    customer_key, customer_number, full_name, age,
    CASE
        WHEN age >= 50 OR age IS NULL THEN '50 and above'
        WHEN age >= 40 THEN '40-49'
        WHEN age >= 30 THEN '30-39'
        WHEN age >= 20 THEN '20-29'
        ELSE 'Under 20'
    END AS age_group,
    segment AS customer_segment,
    latest AS last_order_date,
    recency, total_orders, total_sales, total_quantity, total_products, lifespan,
    per_order AS avg_order_value,
    per_month AS avg_monthly_spend
FROM trading_histories
LEFT JOIN aged_customers USING (customer_key)
WHERE of_customer
