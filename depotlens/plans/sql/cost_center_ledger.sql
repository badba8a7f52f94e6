-- The five vehicle cost categories stacked as one ledger.
WITH maintenance AS (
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
),
tracker AS (
    WITH seen AS (
        SELECT DISTINCT CAST(date_trunc('month', captured_at) AS DATE) AS month, plate
        FROM tracker_pings WHERE captured_at >= TIMESTAMP '2023-01-01' AND captured_at < TIMESTAMP '2026-01-01'
    ), vs AS (SELECT vehicle_id, plate, unnest(store_ids) AS store_id FROM vehicles)
    SELECT vs.store_id, s.month,
           CAST(count(*) * CASE WHEN s.month >= DATE '2024-08-01' THEN 73.05 ELSE 69.90 END AS DECIMAL(18,2)) AS cost
    FROM seen s JOIN vs ON vs.plate = s.plate
    GROUP BY 1, 2
),
toll AS (
    SELECT store_id, CAST(date_trunc('month', due_at) AS DATE) AS month, CAST(sum(amount) AS DECIMAL(18,2)) AS cost
    FROM expenses
    WHERE cost_center = 'PEDAGIO' AND due_at >= TIMESTAMP '2023-01-01' AND due_at < TIMESTAMP '2026-01-01'
    GROUP BY 1, 2
),
fuel AS (
    SELECT r.store_id, CAST(date_trunc('month', r.fueled_at) AS DATE) AS month, CAST(sum(r.total) AS DECIMAL(18,2)) AS cost
    FROM refuels r
    WHERE r.fueled_at >= TIMESTAMP '2023-01-01' AND r.fueled_at < TIMESTAMP '2026-01-01'
      AND r.station_store_id BETWEEN 1 AND 13
      AND r.vehicle_id IN (SELECT vehicle_id FROM vehicles)
    GROUP BY 1, 2
),
outsourced_couriers AS (
    SELECT store_id, CAST(date_trunc('month', issued_at) AS DATE) AS month, CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS cost
    FROM purchase_invoices
    WHERE cost_center = 'DESPESAS COM ENTREGAS (MOTOBOY TERCEIRIZADO)' AND store_id BETWEEN 1 AND 13
      AND created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
    GROUP BY 1, 2
)
SELECT 'maintenance' AS category, store_id, month, CAST(cost AS DECIMAL(18,2)) AS amount FROM maintenance
UNION ALL
SELECT 'tracker' AS category, store_id, month, CAST(cost AS DECIMAL(18,2)) AS amount FROM tracker
UNION ALL
SELECT 'toll' AS category, store_id, month, CAST(cost AS DECIMAL(18,2)) AS amount FROM toll
UNION ALL
SELECT 'fuel' AS category, store_id, month, CAST(cost AS DECIMAL(18,2)) AS amount FROM fuel
UNION ALL
SELECT 'outsourced_couriers' AS category, store_id, month, CAST(cost AS DECIMAL(18,2)) AS amount FROM outsourced_couriers
