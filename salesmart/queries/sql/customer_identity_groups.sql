-- Every id with the smallest id from which it can be reached.
WITH RECURSIVE links AS (
    SELECT DISTINCT one.cst_id AS origin, other.cst_id AS target
    FROM crm_cust_info AS one
    JOIN crm_cust_info AS other USING (cst_key)
    WHERE trim(cst_key, ' ') <> '' AND one.cst_id <> 0 AND other.cst_id <> 0
),
reached (customer_id, root) AS (
    SELECT cst_id, cst_id FROM crm_cust_info WHERE cst_id <> 0
    UNION
    SELECT target, root FROM reached JOIN links ON origin = customer_id
)
SELECT customer_id, min(root) AS group_id, count(DISTINCT root) AS group_size
FROM reached
GROUP BY customer_id
