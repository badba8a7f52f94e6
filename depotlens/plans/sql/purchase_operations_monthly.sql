-- Monthly merchandise purchase and transfer value per store and label, averaged over merged spellings.
WITH groups AS (
    SELECT store_id, operation, month(created_at) AS month_number, sum(total) AS value
    FROM purchase_invoices
    WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
    GROUP BY 1, 2, 3
), labelled AS (
    SELECT *, CASE
        WHEN contains(upper(operation), 'AQUISICAO DE MERCADORIAS DENTRO DO ESTADO PARA COMERCIALIZAC') THEN 'COMPRA MERCADORIAS'
        WHEN contains(upper(operation), 'TRANSFERENCIA DE MERCADORIA(ENTRADA) - ESTADUAL') THEN 'TRANSFERENCIA MERCADORIA'
        ELSE operation END AS label
    FROM groups
), monthly AS (
    SELECT store_id, label AS operation, CAST(month_number AS BIGINT) AS month_number, avg(CAST(value AS DOUBLE)) AS value
    FROM labelled
    WHERE contains(upper(label), 'MERCADORIA') AND NOT contains(upper(label), 'CONSUMO')
      AND NOT contains(upper(label), 'COMODATO') AND store_id <> 1
    GROUP BY 1, 2, 3
), totals AS (
    SELECT store_id, operation, sum(value) AS op_total FROM monthly GROUP BY 1, 2
), shares AS (
    SELECT *, CAST(round(CAST(100.0 * op_total / sum(op_total) OVER () AS DECIMAL(38,10)), 2) AS DOUBLE) AS op_total_pct
    FROM totals
)
SELECT m.store_id, m.operation, m.month_number, m.value, t.op_total, t.op_total_pct
FROM monthly m JOIN shares t USING (store_id, operation)
