-- The revisions that no later one of the same id outdates.
SELECT
    * REPLACE (
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        coalesce(MAP {'m': 'Married', 's': 'Single'}[lower(trim(cst_marital_status, ' '))], 'n/a')
            AS cst_marital_status,
        coalesce(MAP {'m': 'Male', 'f': 'Female'}[lower(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
    ),
    TIMESTAMP '2026-01-15' AS dwh_create_date
FROM crm_cust_info
WHERE cst_id <> 0
QUALIFY cst_create_date IS NOT DISTINCT FROM max(cst_create_date) OVER (PARTITION BY cst_id)
