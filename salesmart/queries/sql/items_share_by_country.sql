-- Units per country, and their percentage.
-- Uses: described_sales
SELECT
    country,
    sum(quantity)::BIGINT AS items_per_country,
    100 * items_per_country / (SELECT nullif(sum(quantity), 0) FROM gold_fact_sales)
        AS percentage_of_distribution
FROM described_sales
GROUP BY country
