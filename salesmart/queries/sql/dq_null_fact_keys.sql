-- Fact rows that lack either key.
-- Uses: gold_fact_sales
FROM gold_fact_sales WHERE customer_key + product_key IS NULL
