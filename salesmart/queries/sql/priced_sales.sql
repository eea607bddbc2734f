-- Raw order lines with the unrounded price and the amount that follows from it.
SELECT
    *,
    coalesce(abs(nullif(sls_price, 0)::DOUBLE), sls_sales / nullif(sls_quantity, 0)) AS exact_price,
    coalesce(
        sls_quantity * abs(nullif(sls_price, 0)::BIGINT),
        round(sls_quantity * abs(exact_price))::BIGINT,
        if(sls_sales > 0, sls_sales, NULL)
    ) AS exact_sales
FROM crm_sales_details
