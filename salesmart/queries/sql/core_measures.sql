-- The basic totals in one row.
-- Uses: gold_fact_sales
SELECT
    sum(sales_amount)::BIGINT AS total_sales,
    sum(quantity)::BIGINT AS total_items,
    sum(price) / nullif(count(price), 0) AS average_price,
    count(order_number) AS no_orders,
    (SELECT count(*) FROM gold_dim_products) AS no_products,
    (SELECT count(*) FROM gold_dim_customers) AS no_customers
FROM gold_fact_sales
