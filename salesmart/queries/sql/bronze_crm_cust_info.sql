-- The typed rows of the delivered files.
-- Uses: delivered_crm_cust_info
SELECT * EXCLUDE (file_path, drop_date) FROM delivered_crm_cust_info
