-- A drained stream gives the customers of the batch load.
-- Uses: silver_crm_cust_info
SELECT * EXCLUDE (dwh_create_date) FROM silver_crm_cust_info
