-- The customer dimension with whole names and ages.
-- Uses: gold_dim_customers
SELECT
    *,
    first_name || ' ' || last_name AS full_name,
    (2026 - year(birth_date) - (strftime(birth_date, '%m-%d') > '01-15')::INT)::INT AS age
FROM gold_dim_customers
