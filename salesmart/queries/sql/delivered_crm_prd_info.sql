-- The typed rows of the delivered files, with the day that each came on.
-- Uses: delivered_fields
SELECT
    coalesce(try_cast(regexp_extract(f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT), 0) AS prd_id,
    f[2] AS prd_key,
    f[3] AS prd_nm,
    coalesce(try_cast(regexp_extract(f[4], '^ *([+-]?\d+) *$', 1) AS INT), 0) AS prd_cost,
    f[5] AS prd_line,
    try_cast(regexp_extract(f[6], '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS prd_start_dt,
    try_cast(regexp_extract(f[7], '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS prd_end_dt,
    drop_date
FROM delivered_fields
WHERE feed = 'crm_prd_info'
