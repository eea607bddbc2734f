-- The trading history of each product key.
-- Uses: trading_histories
SELECT
    product_key, product_name, category, subcategory, cost,
    latest AS last_sale_date,
    recency AS recency_in_months,
    if(
        total_sales > 50000,
        'High Performer',
        if(total_sales > -10000, 'Mid Range', 'Low Performer')
    ) AS product_segment,
    lifespan, total_orders, total_sales, total_quantity, total_customers,
    (
        ((abs(price_millionths) // (priced_lines * 50000) + 1) // 2)::BIGINT
        * sign(price_millionths) * 0.1
    )::DECIMAL(18, 1) AS avg_selling_price,
    per_order AS avg_order_revenue,
    per_month AS avg_monthly_revenue
FROM trading_histories
LEFT JOIN gold_dim_products USING (product_key)
WHERE NOT of_customer
