-- Dimension rows per country and per gender.
-- Uses: gold_dim_customers
SELECT
    if(grouping(country) = 0, 'country', 'gender') AS attribute_name,
    coalesce(country, gender) AS member_name,
    count(*) AS number_of_customers
FROM gold_dim_customers
GROUP BY GROUPING SETS (country, gender)
