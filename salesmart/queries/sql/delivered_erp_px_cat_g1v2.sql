-- The typed rows of the delivered files, with the day that each came on.
-- Uses: delivered_fields
SELECT
    f[1] AS id,
    f[2] AS cat,
    f[3] AS subcat,
    f[4] AS maintenance,
    drop_date
FROM delivered_fields
WHERE feed = 'erp_px_cat_g1v2'
