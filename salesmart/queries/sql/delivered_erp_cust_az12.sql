-- The typed rows of the delivered files, with the day that each came on.
-- Uses: delivered_fields
SELECT
    f[1] AS cid,
    try_cast(regexp_extract(f[2], '^ *(?:0000.*|(\d{4}-\d\d-\d\d)) *$', 1) AS DATE) AS bdate,
    f[3] AS gen,
    drop_date
FROM delivered_fields
WHERE feed = 'erp_cust_az12'
