-- Order lines with the keys of every matching product and customer.
-- Uses: silver_crm_sales_details gold_dim_products gold_dim_customers
FROM (
    SELECT sls_ord_num, product_key, customer_key, sls_order_dt, sls_ship_dt, sls_due_dt,
        sls_sales, sls_quantity, sls_price
    FROM silver_crm_sales_details
    LEFT JOIN gold_dim_products ON product_number = sls_prd_key
    LEFT JOIN gold_dim_customers ON customer_id = sls_cust_id
) AS lines (
    order_number, product_key, customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price
)
