-- Raw order lines, each with whether its measures need a repair.
-- Uses: priced_sales
SELECT
    *,
    least(coalesce(sls_sales, 0), coalesce(sls_quantity, 0), coalesce(sls_price, 0)) < 1
        OR sls_sales <> sls_quantity::BIGINT * sls_price AS faulty
FROM priced_sales
