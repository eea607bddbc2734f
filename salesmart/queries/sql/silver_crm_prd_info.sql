-- Product versions, each ending on the eve of the next.
SELECT
    prd_id,
    replace(whole_key[:5], '-', '_') AS cat_id,
    whole_key[7:] AS prd_key,
    prd_nm,
    prd_cost,
    line AS prd_line,
    prd_start_dt,
    lead(prd_start_dt) OVER history - 1 AS prd_end_dt,
    TIMESTAMP '2026-01-15' AS dwh_create_date
FROM (
    SELECT * RENAME (prd_key AS whole_key), coalesce(
        MAP {'r': 'Road', 's': 'Other Sales', 'm': 'Mountain', 't': 'Touring'}
            [lower(trim(prd_line, ' '))],
        'n/a'
    ) AS line
    FROM crm_prd_info
)
WINDOW history AS (
    PARTITION BY whole_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
        prd_cost NULLS FIRST, line
)
