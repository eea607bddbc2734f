-- The ten customer keys with the most revenue.
-- Uses: revenue_by_customer
SELECT *, (row_number() OVER best_first)::INT AS rank_customers
FROM revenue_by_customer AS buyers
WINDOW best_first AS (ORDER BY buyers.revenue_by_customer DESC NULLS LAST, customer_key NULLS FIRST)
QUALIFY rank_customers <= 10
