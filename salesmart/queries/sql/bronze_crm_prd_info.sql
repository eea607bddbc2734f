-- The typed rows of the delivered files.
-- Uses: delivered_crm_prd_info
SELECT * EXCLUDE (drop_date) FROM delivered_crm_prd_info
