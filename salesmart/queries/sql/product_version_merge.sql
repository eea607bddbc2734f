-- The silver product table of the stored and the delivered versions together.
-- Uses: bronze_crm_prd_info
WITH delivered AS (SELECT DISTINCT * FROM bronze_crm_prd_info WHERE prd_id <> 0),
merged AS (FROM crm_prd_info ANTI JOIN delivered USING (prd_id) UNION ALL FROM delivered)
SELECT * EXCLUDE (dwh_create_date)
FROM (WITH crm_prd_info AS (FROM merged) FROM (${silver_crm_prd_info}))
