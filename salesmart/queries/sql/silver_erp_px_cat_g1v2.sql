-- The category lookup with its load time.
SELECT *, TIMESTAMP '2026-01-15' AS dwh_create_date FROM erp_px_cat_g1v2
