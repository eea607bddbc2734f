-- The headline measures, one per row.
-- Uses: core_measures
SELECT unnest(map_keys(measures)) AS measure_name, unnest(map_values(measures)) AS measure_value
FROM (
    SELECT MAP {
        'Total_sales': total_sales,
        'Total_items': total_items,
        'Average_price': average_price,
        'Number_of_orders': no_orders,
        'Number_of_products': no_products,
        'Number_of_customers': no_customers,
        'Number_of_customers_in_sales': (SELECT count(DISTINCT customer_key) FROM gold_fact_sales)
    } AS measures
    FROM core_measures
)
