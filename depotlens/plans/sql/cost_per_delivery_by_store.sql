-- Per store: total delivery cost, trips and the plain mean of monthly cost per delivery.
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
), vs AS (SELECT vehicle_id, unnest(store_ids) AS store_id FROM vehicles),
fleet AS (
    SELECT store_id, month, sum(amount) AS fleet_cost FROM (
        SELECT DISTINCT vs.store_id, al.invoice_id, al.invoice_store_id, al.a['asset_id'] AS asset_id,
               al.a['amount'] AS amount, al.a['description'] AS description,
               CAST(date_trunc('month', al.created_at) AS DATE) AS month
        FROM alloc al JOIN vs ON al.a['vehicle_id'] = vs.vehicle_id
        WHERE upper(al.a['description']) LIKE '%FROTA%') GROUP BY 1, 2
), trip_months AS (
    SELECT store_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS trips
    FROM trips WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01' GROUP BY 1, 2
), keys AS (
    SELECT store_id, month FROM courier UNION SELECT store_id, month FROM fleet UNION SELECT store_id, month FROM trip_months
), rows AS (
    SELECT k.store_id, coalesce(c.courier_cost, 0) + coalesce(f.fleet_cost, 0) AS total_cost, coalesce(tm.trips, 0) AS trips
    FROM keys k LEFT JOIN courier c USING (store_id, month) LEFT JOIN fleet f USING (store_id, month)
    LEFT JOIN trip_months tm USING (store_id, month)
)
SELECT store_id, CAST(sum(total_cost) AS DECIMAL(18,2)) AS total_cost, CAST(sum(trips) AS BIGINT) AS trips,
       avg(CAST(CASE WHEN trips = 0 THEN total_cost ELSE round_even(CAST(total_cost / trips AS DECIMAL(38,10)), 2) END AS DOUBLE)) AS mean_cost_per_delivery
FROM rows GROUP BY 1
