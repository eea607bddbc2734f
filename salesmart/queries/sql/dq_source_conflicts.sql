-- Pairs of CRM and ERP gender.
-- Uses: silver_crm_cust_info silver_erp_cust_az12
SELECT
    cst_gndr,
    gen,
    coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender,
    count(*) AS pair_count
FROM silver_crm_cust_info
LEFT JOIN silver_erp_cust_az12 ON cid = cst_key
GROUP BY ALL
