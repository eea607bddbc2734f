-- A drained stream gives the fact of the batch build.
-- Uses: gold_fact_sales
FROM gold_fact_sales
