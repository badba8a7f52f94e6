-- Write-off invoices naming car or motorbike plates plus fleet-repair orders, per store and month.
WITH plates AS (
    SELECT regexp_replace(upper(plate), '[^A-Z0-9]', '', 'g') AS p, min(kind) AS kind
    FROM vehicles GROUP BY 1 HAVING length(p) > 0
), inv_docs AS (
    SELECT DISTINCT doc_type, doc_id, store_id, issued_at, total, regexp_replace(upper(notes), '[^A-Z0-9]', '', 'g') AS n
    FROM outbound_documents
    WHERE store_id BETWEEN 1 AND 13 AND issued_at >= TIMESTAMP '2023-01-01' AND issued_at < TIMESTAMP '2026-01-01'
      AND upper(status) = 'NORMAL' AND doc_type = 'INVOICE'
      AND upper(operation) = 'LANCAMENTO EFETUADO A TITULO DE BAIXA DE ESTOQUE (CONSUMO)'
), inv AS (
    SELECT d.store_id, CAST(date_trunc('month', d.issued_at) AS DATE) AS month, p.p, sum(d.total) AS inv
    FROM inv_docs d JOIN plates p ON contains(d.n, p.p) AND p.kind IN ('MOTO', 'CARRO')
    GROUP BY 1, 2, 3
), ord AS (
    SELECT store_id, CAST(date_trunc('month', issued_at) AS DATE) AS month, sum(total) AS ord
    FROM outbound_documents
    WHERE store_id BETWEEN 1 AND 13 AND issued_at >= TIMESTAMP '2023-01-01' AND issued_at < TIMESTAMP '2026-01-01'
      AND upper(status) = 'NORMAL' AND doc_type = 'ORDER' AND operation = 'BAIXA PARA CONSUMO'
      AND cost_center = 'FROTA REPAROS/CONSERTOS'
    GROUP BY 1, 2
), rows AS (
    SELECT i.store_id, i.month, i.inv + coalesce(o.ord, 0) AS cost
    FROM inv i LEFT JOIN ord o ON o.store_id = i.store_id AND o.month = i.month
    UNION ALL
    SELECT o.store_id, o.month, o.ord FROM ord o
    WHERE NOT EXISTS (SELECT 1 FROM inv i WHERE i.store_id = o.store_id AND i.month = o.month)
)
SELECT store_id, month, CAST(sum(cost) AS DECIMAL(18,2)) AS cost FROM rows GROUP BY 1, 2
