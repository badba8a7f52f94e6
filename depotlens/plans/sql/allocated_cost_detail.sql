-- Allocation rows charged to every store of their vehicle, distinct, with share of invoice.
WITH alloc AS (
    SELECT invoice_id, created_at, total AS invoice_total, unnest(allocations) AS a FROM purchase_invoices
    WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
), vs AS (SELECT vehicle_id, plate, unnest(store_ids) AS store_id FROM vehicles),
rows AS (
    SELECT DISTINCT vs.store_id, al.invoice_id, al.a['asset_id'] AS asset_id, vs.plate, al.a['amount'] AS amount,
           al.a['description'] AS description, al.created_at, al.invoice_total
    FROM alloc al LEFT JOIN vs ON vs.vehicle_id = al.a['vehicle_id']
)
SELECT *, CASE WHEN invoice_total IS NULL OR invoice_total = 0 THEN NULL
               ELSE CAST(amount AS DOUBLE) / CAST(invoice_total AS DOUBLE) END AS share
FROM rows
