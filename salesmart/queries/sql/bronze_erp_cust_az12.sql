-- The typed rows of the delivered files.
-- Uses: delivered_erp_cust_az12
SELECT * EXCLUDE (drop_date) FROM delivered_erp_cust_az12
