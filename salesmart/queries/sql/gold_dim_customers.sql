-- Customers with their ERP details, numbered in the order of all their columns.
-- Uses: silver_crm_cust_info silver_erp_cust_az12 silver_erp_loc_a101
SELECT
    row_number() OVER (
        ORDER BY customer_id, customer_number NULLS FIRST, first_name NULLS FIRST,
            last_name NULLS FIRST, country NULLS FIRST, marital_status, gender,
            birth_date NULLS FIRST
    ) AS customer_key,
    *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
        coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a'), bdate, cst_create_date
    FROM silver_crm_cust_info
    LEFT JOIN silver_erp_cust_az12 AS person ON person.cid = cst_key
    LEFT JOIN silver_erp_loc_a101 AS place ON place.cid = cst_key
) AS members (
    customer_id, customer_number, first_name, last_name, country, marital_status,
    gender, birth_date, create_date
)
