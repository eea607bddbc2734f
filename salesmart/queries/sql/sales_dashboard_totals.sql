-- The cube over year, country and category.
-- Uses: described_sales
SELECT
    grouping(order_year) = 0 AS by_year,
    grouping(country) = 0 AS by_country,
    grouping(category) = 0 AS by_category,
    order_year,
    country,
    category,
    sum(sales_amount)::BIGINT AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT order_number) AS total_orders,
    count(DISTINCT customer_key) AS total_customers
FROM (SELECT *, year(order_date)::INT AS order_year FROM described_sales)
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
