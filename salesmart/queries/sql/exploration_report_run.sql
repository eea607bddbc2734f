-- The size of each exploratory report.
-- Uses: dimension_members product_hierarchy order_date_range youngest_and_oldest_customers
-- Uses: kpi_report customers_by_country_and_gender products_by_category revenue_by_category
-- Uses: revenue_by_customer items_share_by_country top_and_bottom_products top_customers
-- Uses: least_active_customers
FROM (
    SELECT 'dimension_members', count(*) FROM dimension_members
    UNION ALL
    SELECT 'product_hierarchy', count(*) FROM product_hierarchy
    UNION ALL
    SELECT 'order_date_range', count(*) FROM order_date_range
    UNION ALL
    SELECT 'youngest_and_oldest_customers', count(*) FROM youngest_and_oldest_customers
    UNION ALL
    SELECT 'kpi_report', count(*) FROM kpi_report
    UNION ALL
    SELECT 'customers_by_country_and_gender', count(*) FROM customers_by_country_and_gender
    UNION ALL
    SELECT 'products_by_category', count(*) FROM products_by_category
    UNION ALL
    SELECT 'revenue_by_category', count(*) FROM revenue_by_category
    UNION ALL
    SELECT 'revenue_by_customer', count(*) FROM revenue_by_customer
    UNION ALL
    SELECT 'items_share_by_country', count(*) FROM items_share_by_country
    UNION ALL
    SELECT 'top_and_bottom_products', count(*) FROM top_and_bottom_products
    UNION ALL
    SELECT 'top_customers', count(*) FROM top_customers
    UNION ALL
    SELECT 'least_active_customers', count(*) FROM least_active_customers
) AS sizes (report_name, row_count)
