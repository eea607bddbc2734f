-- The typed rows of the delivered files.
-- Uses: delivered_erp_px_cat_g1v2
SELECT * EXCLUDE (drop_date) FROM delivered_erp_px_cat_g1v2
