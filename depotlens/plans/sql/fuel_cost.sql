-- Fuel cost per store and month: registered vehicles, stations inside the chain.
SELECT r.store_id, CAST(date_trunc('month', r.fueled_at) AS DATE) AS month, CAST(sum(r.total) AS DECIMAL(18,2)) AS cost
FROM refuels r
WHERE r.fueled_at >= TIMESTAMP '2023-01-01' AND r.fueled_at < TIMESTAMP '2026-01-01'
  AND r.station_store_id BETWEEN 1 AND 13
  AND r.vehicle_id IN (SELECT vehicle_id FROM vehicles)
GROUP BY 1, 2
