-- The merged order lines with the keys that all loads together hand out.
-- Uses: sales_order_upsert stable_customer_keys delivered_crm_prd_info
WITH first_loads AS (
    SELECT prd_key[7:] AS product_number, drop_date AS added_on, max(prd_start_dt) AS started
    FROM (FROM crm_prd_info UNION ALL BY NAME FROM delivered_crm_prd_info WHERE prd_id <> 0)
    WHERE product_number <> ''
    GROUP BY product_number, added_on
    QUALIFY row_number() OVER (PARTITION BY product_number ORDER BY added_on NULLS FIRST) = 1
),
products AS (
    SELECT
        *,
        row_number() OVER (ORDER BY added_on NULLS FIRST, started NULLS FIRST, product_number)
            AS product_key
    FROM first_loads
)
SELECT
    sls_ord_num AS order_number,
    product_key,
    customer_key,
    sls_order_dt AS order_date,
    sls_ship_dt AS shipping_date,
    sls_due_dt AS due_date,
    sls_sales AS sales_amount,
    sls_quantity AS quantity,
    sls_price AS price,
    drop_date,
    coalesce(
        greatest(products.added_on, customers.added_on) > coalesce(drop_date, '-infinity'), false
    ) AS keyed_late
FROM sales_order_upsert
LEFT JOIN products ON sls_prd_key = product_number
LEFT JOIN stable_customer_keys AS customers ON sls_cust_id = customer_id
