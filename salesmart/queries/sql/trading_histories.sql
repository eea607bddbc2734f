-- Totals of the dated sales, once per customer key and once per product key.
-- Uses: gold_fact_sales
SELECT
    grouping(customer_key) = 0 AS of_customer,
    customer_key,
    product_key,
    count(DISTINCT order_number) AS total_orders,
    count(DISTINCT product_key) AS total_products,
    count(DISTINCT customer_key) AS total_customers,
    sum(sales_amount)::BIGINT AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    sum(
        sign(sales_amount) * sign(quantity)
        * ((abs(sales_amount)::HUGEINT * 2000000 // abs(quantity::BIGINT) + 1) // 2)
    ) AS price_millionths,
    count(sales_amount / quantity) AS priced_lines,
    min(order_date) AS earliest,
    max(order_date) AS latest,
    (date_diff('month', earliest, latest) - (day(latest) < day(earliest))::INT)::INT AS lifespan,
    (
        date_diff('month', latest, DATE '2026-01-15')
        + if(latest <= DATE '2026-01-15', -(day(latest) > 15)::INT, (day(latest) < 15)::INT)
    )::INT AS recency,
    CASE
        WHEN lifespan < 12 THEN 'New'
        WHEN total_sales > 5000 THEN 'VIP'
        WHEN total_sales <= 5000 THEN 'Regular'
    END AS segment,
    if(total_orders > 0, total_sales / total_orders, 0) AS per_order,
    total_sales / greatest(lifespan, 1) AS per_month
FROM gold_fact_sales
WHERE order_date IS NOT NULL
GROUP BY GROUPING SETS (customer_key, product_key)
