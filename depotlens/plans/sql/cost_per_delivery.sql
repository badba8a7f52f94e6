-- Courier payroll plus fleet cost per store and month over trips, default period.
WITH courier AS (
    SELECT store_id, CAST(date_trunc('month', paid_at) AS DATE) AS month, sum(amount) AS courier_cost
    FROM expenses
    WHERE cost_center_id = 14 AND upper(payee) = 'OWN COMPANY (COURIERS)'
      AND paid_at >= TIMESTAMP '2023-01-01' AND paid_at < TIMESTAMP '2026-01-01'
    GROUP BY 1, 2
), alloc AS (
    SELECT invoice_id, store_id AS invoice_store_id, created_at, unnest(allocations) AS a
    FROM purchase_invoices
    WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
), vs AS (
    SELECT vehicle_id, unnest(store_ids) AS store_id FROM vehicles
), fleet_rows AS (
    SELECT DISTINCT vs.store_id, al.invoice_id, al.invoice_store_id, al.a['asset_id'] AS asset_id,
           al.a['amount'] AS amount, al.a['description'] AS description,
           CAST(date_trunc('month', al.created_at) AS DATE) AS month
    FROM alloc al JOIN vs ON al.a['vehicle_id'] = vs.vehicle_id
    WHERE upper(al.a['description']) LIKE '%FROTA%'
), fleet AS (
    SELECT store_id, month, sum(amount) AS fleet_cost FROM fleet_rows GROUP BY 1, 2
), items AS (
    SELECT trip_id, store_id, sum(item) AS items FROM stops
    WHERE route_meters IS NOT NULL AND sale_type = 'ROMANEIO'
      AND created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
      AND NOT (upper(buyer_name) LIKE 'OWN COMPANY%')
    GROUP BY 1, 2
), trip_months AS (
    SELECT t.store_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month,
           count(*) AS trips, coalesce(sum(i.items), 0) AS item_sum
    FROM trips t LEFT JOIN items i ON i.trip_id = t.trip_id AND i.store_id = t.store_id
    WHERE t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01'
    GROUP BY 1, 2
), keys AS (
    SELECT store_id, month FROM courier UNION SELECT store_id, month FROM fleet
    UNION SELECT store_id, month FROM trip_months
), merged AS (
    SELECT k.store_id, k.month,
           CAST(coalesce(c.courier_cost, 0) AS DECIMAL(18,2)) AS courier_cost,
           CAST(coalesce(f.fleet_cost, 0) AS DECIMAL(18,2)) AS fleet_cost,
           CAST(coalesce(tm.trips, 0) AS BIGINT) AS trips,
           CAST(coalesce(tm.item_sum, 0) AS BIGINT) AS item_sum
    FROM keys k
    LEFT JOIN courier c ON c.store_id = k.store_id AND c.month = k.month
    LEFT JOIN fleet f ON f.store_id = k.store_id AND f.month = k.month
    LEFT JOIN trip_months tm ON tm.store_id = k.store_id AND tm.month = k.month
)
SELECT store_id, month, courier_cost, fleet_cost, trips, item_sum,
       CAST(courier_cost + fleet_cost AS DECIMAL(18,2)) AS total_cost,
       CAST(CASE WHEN trips = 0 THEN courier_cost + fleet_cost
            ELSE round_even(CAST((courier_cost + fleet_cost) / trips AS DECIMAL(38,10)), 2) END AS DECIMAL(18,2))
           AS cost_per_delivery
FROM merged
