-- The typed rows of the delivered files.
-- Uses: delivered_erp_loc_a101
SELECT * EXCLUDE (drop_date) FROM delivered_erp_loc_a101
