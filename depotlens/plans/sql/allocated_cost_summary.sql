-- Allocated cost per grain (store, day, month, description, asset) plus an overall row with the median.
WITH alloc AS (
    SELECT invoice_id, created_at, total AS invoice_total, unnest(allocations) AS a FROM purchase_invoices
    WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
), vs AS (SELECT vehicle_id, plate, unnest(store_ids) AS store_id FROM vehicles),
detail AS (
    SELECT DISTINCT vs.store_id, al.invoice_id, al.a['asset_id'] AS asset_id, vs.plate, al.a['amount'] AS amount,
           al.a['description'] AS description, al.created_at, al.invoice_total
    FROM alloc al LEFT JOIN vs ON vs.vehicle_id = al.a['vehicle_id']
), kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, created_at, amount ORDER BY invoice_id NULLS LAST, asset_id NULLS LAST) AS rn
        FROM detail) WHERE rn = 1
), g AS (
    SELECT 'store' AS grain, CAST(store_id AS VARCHAR) AS value, amount FROM kept
    UNION ALL SELECT 'day', strftime(created_at, '%Y-%m-%d'), amount FROM kept
    UNION ALL SELECT 'month', strftime(created_at, '%Y-%m'), amount FROM kept
    UNION ALL SELECT 'description', description, amount FROM kept
    UNION ALL SELECT 'asset', CAST(asset_id AS VARCHAR), amount FROM kept
)
SELECT grain, value, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total, avg(CAST(amount AS DOUBLE)) AS mean_amount,
       count(*) AS rows, NULL::DOUBLE AS median_amount, NULL::BIGINT AS stores
FROM g GROUP BY 1, 2
UNION ALL
SELECT 'all', NULL, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)), avg(CAST(amount AS DOUBLE)), count(*),
       CAST(median(CAST(amount AS DOUBLE)) AS DOUBLE), count(DISTINCT store_id)
FROM kept
