-- Customer ids numbered by the load that first brought them.
-- Uses: delivered_crm_cust_info
SELECT
    cst_id AS customer_id,
    row_number() OVER (ORDER BY added_on NULLS FIRST, cst_id) AS customer_key,
    added_on
FROM (
    SELECT cst_id, if(count(drop_date) = count(*), min(drop_date), NULL) AS added_on
    FROM (FROM crm_cust_info UNION ALL BY NAME FROM delivered_crm_cust_info)
    WHERE cst_id <> 0
    GROUP BY cst_id
)
