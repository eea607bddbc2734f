-- The typed rows of the delivered files.
-- Uses: delivered_crm_sales_details
SELECT * EXCLUDE (file_path, drop_date) FROM delivered_crm_sales_details
