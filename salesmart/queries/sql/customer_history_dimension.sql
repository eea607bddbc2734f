-- One revision per id and day, of which those that differ from the one before are versions.
-- Uses: delivered_crm_cust_info
WITH winners AS (
    SELECT
        cst_id AS customer_id,
        cst_key AS customer_number,
        trim(cst_firstname, ' ') AS first_name,
        trim(cst_lastname, ' ') AS last_name,
        CASE lower(trim(cst_marital_status, ' '))
            WHEN 'm' THEN 'Married' WHEN 's' THEN 'Single' ELSE 'n/a'
        END AS marital_status,
        CASE lower(trim(cst_gndr, ' '))
            WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE 'n/a'
        END AS gender,
        cst_create_date AS valid_from
    FROM (FROM crm_cust_info UNION ALL BY NAME FROM delivered_crm_cust_info)
    WHERE cst_id <> 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cst_id, cst_create_date
        ORDER BY
            drop_date DESC NULLS LAST, customer_number DESC NULLS LAST, first_name DESC NULLS LAST,
            last_name DESC NULLS LAST, marital_status DESC, gender DESC
    )
),
changes AS (
    SELECT *, [customer_number, first_name, last_name, marital_status, gender] AS state
    FROM winners
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    customer_id,
    (row_number() OVER timeline)::INT AS version_no,
    * EXCLUDE (customer_id, state),
    lead(valid_from) OVER timeline - 1 AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
