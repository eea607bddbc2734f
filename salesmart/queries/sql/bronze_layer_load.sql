-- Files and data lines per feed.
SELECT
    'bronze_' || feed AS table_name,
    count(DISTINCT file_path) AS file_count,
    count(*) FILTER (line_no <> 1 AND line_text <> '') AS row_count
FROM unnest([
    'crm_cust_info', 'crm_prd_info', 'crm_sales_details',
    'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
]) AS feeds (feed)
LEFT JOIN feed_lines USING (feed)
GROUP BY feed
