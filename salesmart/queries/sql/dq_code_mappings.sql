-- Each raw code with the label that it gets.
-- Uses: dq_value_domains
SELECT
    domains.column_name,
    raw_value,
    coalesce(
        label, if(domains.column_name = 'cntry', trim(nullif(raw_value, ''), ' '), NULL), 'n/a'
    ) AS cleansed_value,
    row_count
FROM dq_value_domains AS domains
LEFT JOIN (
    VALUES ('cst_gndr', 'm', 'Male'), ('cst_gndr', 'f', 'Female'),
        ('cst_marital_status', 'm', 'Married'), ('cst_marital_status', 's', 'Single'),
        ('prd_line', 'r', 'Road'), ('prd_line', 's', 'Other Sales'),
        ('prd_line', 'm', 'Mountain'), ('prd_line', 't', 'Touring'),
        ('gen', 'm', 'Male'), ('gen', 'male', 'Male'),
        ('gen', 'f', 'Female'), ('gen', 'female', 'Female'),
        ('cntry', 'us', 'United States'), ('cntry', 'usa', 'United States'),
        ('cntry', 'de', 'Germany')
) AS labels (column_name, code, label)
    ON labels.column_name = domains.column_name AND code = lower(trim(raw_value, ' '))
WHERE domains.column_name NOT IN ('cat', 'subcat', 'maintenance')
