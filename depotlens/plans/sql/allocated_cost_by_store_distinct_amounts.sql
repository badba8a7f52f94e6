-- Per charged store: sum, mean and count of its distinct allocation amounts.
WITH alloc AS (
    SELECT unnest(allocations) AS a FROM purchase_invoices
    WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
), vs AS (SELECT vehicle_id, unnest(store_ids) AS store_id FROM vehicles),
pairs AS (
    SELECT DISTINCT vs.store_id, al.a['amount'] AS amount FROM alloc al JOIN vs ON vs.vehicle_id = al.a['vehicle_id']
    WHERE al.a['amount'] IS NOT NULL
)
SELECT store_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total, avg(CAST(amount AS DOUBLE)) AS mean_amount, count(*) AS pairs
FROM pairs GROUP BY 1
