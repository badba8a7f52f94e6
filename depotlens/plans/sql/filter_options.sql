-- Sorted value lists for the store, cost-centre, allocation-description and week filters.
WITH v AS (
    SELECT 'store' AS dimension, CAST(store_id AS VARCHAR) AS value, store_id AS n
    FROM (SELECT store_id FROM trips UNION SELECT store_id FROM expenses) WHERE store_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'cost_center', cost_center, NULL FROM expenses WHERE cost_center IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'allocation_description', d, NULL
    FROM (SELECT unnest(allocations)['description'] AS d FROM purchase_invoices) WHERE d IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'week', CAST(w AS VARCHAR), w FROM (
        SELECT CASE WHEN isoyear(created_at) < year(created_at) THEN 0 WHEN isoyear(created_at) > year(created_at) THEN 53
               ELSE weekofyear(created_at) END AS w FROM trips)
)
SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY n NULLS LAST, value COLLATE C) AS position
FROM v
