-- Control totals of each analysis and BI report.
-- Uses: sales_by_year sales_by_month cumulative_sales_yearly cumulative_sales_monthly
-- Uses: product_yearly_performance category_contribution product_cost_bands customer_segments
-- Uses: gold_report_customers gold_report_products
FROM (
    SELECT 'sales_by_year', count(*), sum(total_sales_per_year)::BIGINT FROM sales_by_year
    UNION ALL
    SELECT 'sales_by_month', count(*), sum(total_sales_per_month)::BIGINT FROM sales_by_month
    UNION ALL
    SELECT 'cumulative_sales_yearly', count(*), sum(total_sales_per_year)::BIGINT
    FROM cumulative_sales_yearly
    UNION ALL
    SELECT 'cumulative_sales_monthly', count(*), sum(total_sales_per_month)::BIGINT
    FROM cumulative_sales_monthly
    UNION ALL
    SELECT 'product_yearly_performance', count(*), sum(total_sales_per_product_per_year)::BIGINT
    FROM product_yearly_performance
    UNION ALL
    SELECT 'category_contribution', count(*), sum(total_sales_per_category)::BIGINT
    FROM category_contribution
    UNION ALL
    SELECT 'product_cost_bands', count(*), NULL FROM product_cost_bands
    UNION ALL
    SELECT 'customer_segments', count(*), NULL FROM customer_segments
    UNION ALL
    SELECT 'gold_report_customers', count(*), sum(total_sales)::BIGINT FROM gold_report_customers
    UNION ALL
    SELECT 'gold_report_products', count(*), sum(total_sales)::BIGINT FROM gold_report_products
) AS totals (report_name, row_count, sales_total)
