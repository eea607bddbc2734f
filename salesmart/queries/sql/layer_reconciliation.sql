-- Lines and revenue per order year in each layer.
-- Uses: gold_fact_sales
SELECT source.*, fact.* EXCLUDE (order_year)
FROM (
    SELECT
        year(try_strptime(regexp_extract(sls_order_dt::TEXT, '^\d{8}$'), '%Y%m%d'))::INT
            AS order_year,
        count(*) AS source_lines,
        coalesce(sum(sls_sales), 0)::BIGINT AS raw_sales,
        count(*) FILTER (exact_sales IS DISTINCT FROM sls_sales) AS repaired_lines,
        coalesce(sum(exact_sales), 0)::BIGINT AS silver_sales
    FROM priced_sales
    GROUP BY ALL
) AS source
JOIN (
    SELECT
        year(order_date) AS order_year,
        count(*) AS fact_rows,
        coalesce(sum(sales_amount), 0)::BIGINT AS fact_sales,
        coalesce(sum(sales_amount) FILTER (customer_key + product_key IS NULL), 0)::BIGINT
            AS unmatched_sales
    FROM gold_fact_sales
    GROUP BY ALL
) AS fact ON fact.order_year IS NOT DISTINCT FROM source.order_year
