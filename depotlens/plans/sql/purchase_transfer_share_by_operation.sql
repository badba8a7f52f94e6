-- Merchandise purchases versus transfers across the chain per operation label.
WITH groups AS (
    SELECT store_id, operation, month(created_at) AS m, count(*) AS invoices, sum(total) AS value
    FROM purchase_invoices
    WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
    GROUP BY 1, 2, 3
), labelled AS (
    SELECT *, CASE
        WHEN contains(upper(operation), 'AQUISICAO DE MERCADORIAS DENTRO DO ESTADO PARA COMERCIALIZAC') THEN 'COMPRA MERCADORIAS'
        WHEN contains(upper(operation), 'TRANSFERENCIA DE MERCADORIA(ENTRADA) - ESTADUAL') THEN 'TRANSFERENCIA MERCADORIA'
        ELSE operation END AS label
    FROM groups
), kept AS (
    SELECT * FROM labelled
    WHERE contains(upper(label), 'MERCADORIA') AND NOT contains(upper(label), 'CONSUMO')
      AND NOT contains(upper(label), 'COMODATO') AND store_id <> 1
), per AS (
    SELECT label AS operation, CAST(sum(invoices) AS BIGINT) AS invoices, CAST(coalesce(sum(value), 0) AS DECIMAL(18,2)) AS total
    FROM kept GROUP BY 1
)
SELECT operation, invoices, total,
       CASE WHEN sum(total) OVER () = 0 THEN 0.0
            ELSE CAST(round(CAST(100.0 * total / sum(total) OVER () AS DECIMAL(38,10)), 2) AS DOUBLE) END AS pct_of_all
FROM per
