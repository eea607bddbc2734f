-- The typed rows of the delivered files, with the day that each came on.
-- Uses: delivered_fields
SELECT
    f[1] AS cid,
    f[2] AS cntry,
    drop_date
FROM delivered_fields
WHERE feed = 'erp_loc_a101'
