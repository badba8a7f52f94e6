-- Per vehicle and month: fuel, fleet allocations, plate-naming write-offs, trip kilometres and cost per km.
WITH plates AS (
    SELECT regexp_replace(upper(plate), '[^A-Z0-9]', '', 'g') AS p, min(kind) AS kind
    FROM vehicles GROUP BY 1 HAVING length(p) > 0
), inv_docs AS (
    SELECT DISTINCT doc_type, doc_id, store_id, issued_at, total, regexp_replace(upper(notes), '[^A-Z0-9]', '', 'g') AS n
    FROM outbound_documents
    WHERE store_id BETWEEN 1 AND 13 AND issued_at >= TIMESTAMP '2023-01-01' AND issued_at < TIMESTAMP '2026-01-01'
      AND upper(status) = 'NORMAL' AND doc_type = 'INVOICE'
      AND upper(operation) = 'LANCAMENTO EFETUADO A TITULO DE BAIXA DE ESTOQUE (CONSUMO)'
), maint AS (
    SELECT v.vehicle_id, CAST(date_trunc('month', d.issued_at) AS DATE) AS month, sum(d.total) AS maintenance
    FROM inv_docs d JOIN plates p ON contains(d.n, p.p)
    JOIN vehicles v ON regexp_replace(upper(v.plate), '[^A-Z0-9]', '', 'g') = p.p
    GROUP BY 1, 2
), fuel AS (
    SELECT vehicle_id, CAST(date_trunc('month', fueled_at) AS DATE) AS month, sum(total) AS fuel FROM refuels
    WHERE fueled_at >= TIMESTAMP '2023-01-01' AND fueled_at < TIMESTAMP '2026-01-01' GROUP BY 1, 2
), fleet AS (
    SELECT a['vehicle_id'] AS vehicle_id, CAST(date_trunc('month', created_at) AS DATE) AS month, sum(a['amount']) AS fleet
    FROM (SELECT created_at, unnest(allocations) AS a FROM purchase_invoices
          WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01')
    WHERE upper(a['description']) LIKE '%FROTA%' GROUP BY 1, 2
), km AS (
    SELECT vehicle_id, CAST(date_trunc('month', created_at) AS DATE) AS month, sum(odometer_in - odometer_out) AS km FROM trips
    WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01' GROUP BY 1, 2
    HAVING sum(odometer_in - odometer_out) IS NOT NULL
), keys AS (
    SELECT vehicle_id, month FROM fuel UNION SELECT vehicle_id, month FROM fleet
    UNION SELECT vehicle_id, month FROM maint UNION SELECT vehicle_id, month FROM km
), rows AS (
    SELECT k.vehicle_id, k.month, CAST(coalesce(f.fuel, 0) AS DECIMAL(18,2)) AS fuel, CAST(coalesce(fl.fleet, 0) AS DECIMAL(18,2)) AS fleet,
           CAST(coalesce(m.maintenance, 0) AS DECIMAL(18,2)) AS maintenance, CAST(coalesce(km.km, 0) AS BIGINT) AS km
    FROM keys k LEFT JOIN fuel f USING (vehicle_id, month) LEFT JOIN fleet fl USING (vehicle_id, month)
    LEFT JOIN maint m USING (vehicle_id, month) LEFT JOIN km USING (vehicle_id, month)
    WHERE k.vehicle_id IN (SELECT vehicle_id FROM vehicles)
)
SELECT *, CAST(fuel + fleet + maintenance AS DECIMAL(18,2)) AS total,
       CASE WHEN km > 0 THEN CAST(fuel + fleet + maintenance AS DOUBLE) / km END AS cost_per_km
FROM rows
