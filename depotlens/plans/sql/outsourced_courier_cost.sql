-- Outsourced courier invoices selected by entry date, bucketed by issue month.
SELECT store_id, CAST(date_trunc('month', issued_at) AS DATE) AS month, CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS cost
FROM purchase_invoices
WHERE cost_center = 'DESPESAS COM ENTREGAS (MOTOBOY TERCEIRIZADO)' AND store_id BETWEEN 1 AND 13
  AND created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
GROUP BY 1, 2
