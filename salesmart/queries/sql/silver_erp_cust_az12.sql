-- Demographics with plain customer numbers and no future births.
SELECT
    regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid,
    if(bdate <= DATE '2026-01-15', bdate, NULL) AS bdate,
    coalesce(
        MAP {'m': 'Male', 'male': 'Male', 'f': 'Female', 'female': 'Female'}[lower(trim(gen, ' '))],
        'n/a'
    ) AS gen,
    TIMESTAMP '2026-01-15' AS dwh_create_date
FROM erp_cust_az12
