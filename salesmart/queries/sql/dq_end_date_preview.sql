-- Product versions whose derived end differs from the raw one.
SELECT
    prd_id, prd_key, prd_start_dt, prd_end_dt,
    lead(prd_start_dt) OVER history - 1 AS new_prd_end_dt
FROM crm_prd_info
WINDOW history AS (
    PARTITION BY prd_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
        -- The codes in the order of their labels, with 'n/a' last.
        list_position(['m', 's', 'r', 't'], lower(trim(prd_line, ' '))) NULLS LAST,
        prd_end_dt NULLS FIRST
)
QUALIFY new_prd_end_dt IS DISTINCT FROM prd_end_dt
