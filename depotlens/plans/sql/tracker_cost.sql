-- Tracker fees: vehicles seen per month times the fee in force.
WITH seen AS (
    SELECT DISTINCT CAST(date_trunc('month', captured_at) AS DATE) AS month, plate
    FROM tracker_pings WHERE captured_at >= TIMESTAMP '2023-01-01' AND captured_at < TIMESTAMP '2026-01-01'
), vs AS (SELECT vehicle_id, plate, unnest(store_ids) AS store_id FROM vehicles)
SELECT vs.store_id, s.month, count(*) AS vehicles,
       CAST(count(*) * CASE WHEN s.month >= DATE '2024-08-01' THEN 73.05 ELSE 69.90 END AS DECIMAL(18,2)) AS cost
FROM seen s JOIN vs ON vs.plate = s.plate
GROUP BY 1, 2
