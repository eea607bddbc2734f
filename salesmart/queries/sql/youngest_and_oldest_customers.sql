-- The customers born on the first and on the last birth date.
-- Uses: aged_customers
SELECT extreme, customer_key, first_name, last_name, birth_date, age
FROM aged_customers
JOIN (
    SELECT
        unnest(['youngest', 'oldest']) AS extreme,
        unnest([max(birth_date), min(birth_date)]) AS birth_date
    FROM aged_customers
) USING (birth_date)
