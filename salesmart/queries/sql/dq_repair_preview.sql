-- Faulty raw lines beside their repaired measures.
-- Uses: faulty_sales
SELECT
    sls_ord_num, sls_sales, sls_quantity, sls_price,
    exact_sales::DOUBLE AS new_sls_sales,
    exact_price + 0 AS new_sls_price
FROM faulty_sales
WHERE faulty
