-- The typed rows of the delivered files, with the file and day that each came in.
-- Uses: delivered_fields
SELECT
    f[1] AS sls_ord_num,
    f[2] AS sls_prd_key,
    coalesce(try_cast(regexp_extract(f[3], '^ *([+-]?\d+) *$', 1) AS BIGINT), 0) AS sls_cust_id,
    coalesce(try_cast(regexp_extract(f[4], '^ *([+-]?\d+) *$', 1) AS INT), 0) AS sls_order_dt,
    coalesce(try_cast(regexp_extract(f[5], '^ *([+-]?\d+) *$', 1) AS INT), 0) AS sls_ship_dt,
    coalesce(try_cast(regexp_extract(f[6], '^ *([+-]?\d+) *$', 1) AS INT), 0) AS sls_due_dt,
    coalesce(try_cast(regexp_extract(f[7], '^ *([+-]?\d+) *$', 1) AS INT), 0) AS sls_sales,
    coalesce(try_cast(regexp_extract(f[8], '^ *([+-]?\d+) *$', 1) AS INT), 0) AS sls_quantity,
    coalesce(try_cast(regexp_extract(f[9], '^ *([+-]?\d+) *$', 1) AS INT), 0) AS sls_price,
    file_path,
    drop_date
FROM delivered_fields
WHERE feed = 'crm_sales_details'
