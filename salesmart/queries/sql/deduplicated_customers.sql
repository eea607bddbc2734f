-- The most complete, then the last, dimension row of each id, numbered afresh.
-- Uses: gold_dim_customers
SELECT * REPLACE (row_number() OVER (ORDER BY customer_key) AS customer_key)
FROM (
    FROM gold_dim_customers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY
            len(list_filter(
                [customer_number, first_name, last_name, country, marital_status, gender,
                    birth_date::TEXT],
                lambda cell: cell NOT IN ('', 'n/a')
            )) DESC,
            customer_key DESC
    )
)
