-- The typed rows of the delivered files, with the file and day that each came in.
-- Uses: delivered_fields
SELECT
    coalesce(try_cast(regexp_extract(f[1], '^ *([+-]?\d+) *$', 1) AS BIGINT), 0) AS cst_id,
    f[2] AS cst_key,
    f[3] AS cst_firstname,
    f[4] AS cst_lastname,
    f[5] AS cst_marital_status,
    f[6] AS cst_gndr,
    try_cast(regexp_extract(f[7], '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE)
        AS cst_create_date,
    file_path,
    drop_date
FROM delivered_fields
WHERE feed = 'crm_cust_info'
