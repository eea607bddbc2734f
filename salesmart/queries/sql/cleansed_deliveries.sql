-- The delivered order lines after cleansing, with their files and days.
-- Uses: delivered_crm_sales_details
WITH crm_sales_details AS (FROM delivered_crm_sales_details)
SELECT * EXCLUDE (dwh_create_date) FROM (${silver_crm_sales_details})
