-- Toll cost per store and due month.
SELECT store_id, CAST(date_trunc('month', due_at) AS DATE) AS month, CAST(sum(amount) AS DECIMAL(18,2)) AS cost
FROM expenses
WHERE cost_center = 'PEDAGIO' AND due_at >= TIMESTAMP '2023-01-01' AND due_at < TIMESTAMP '2026-01-01'
GROUP BY 1, 2
