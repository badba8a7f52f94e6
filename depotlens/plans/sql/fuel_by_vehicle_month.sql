-- Litres of the first fuel, money and kilometres per store, registered vehicle and month.
SELECT r.store_id, r.vehicle_id, max(v.plate) AS plate, CAST(date_trunc('month', r.fueled_at) AS DATE) AS month,
       CAST(sum(r.litres_1) AS DECIMAL(18,2)) AS litres, CAST(sum(r.total) AS DECIMAL(18,2)) AS value,
       CAST(coalesce(sum(r.km), 0) AS BIGINT) AS km
FROM refuels r JOIN vehicles v ON v.vehicle_id = r.vehicle_id
WHERE r.fueled_at >= TIMESTAMP '2023-01-01' AND r.fueled_at < TIMESTAMP '2026-01-01'
GROUP BY r.store_id, r.vehicle_id, 4
