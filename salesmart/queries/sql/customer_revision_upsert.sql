-- Per id, the rows of whichever side is newer; the delivery wins a tie.
-- Uses: bronze_crm_cust_info silver_crm_cust_info
WITH changes AS (
    WITH crm_cust_info AS (FROM bronze_crm_cust_info) FROM (${silver_crm_cust_info})
),
sides AS (
    SELECT *, false AS delivered FROM silver_crm_cust_info
    UNION ALL
    SELECT *, true FROM changes
)
SELECT
    * EXCLUDE (dwh_create_date, delivered),
    if(delivered, if(bool_and(delivered) OVER customer, 'inserted', 'updated'), 'kept') AS outcome
FROM sides
WINDOW customer AS (PARTITION BY cst_id)
QUALIFY rank() OVER (customer ORDER BY cst_create_date DESC NULLS LAST, delivered DESC) = 1
