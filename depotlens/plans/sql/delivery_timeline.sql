-- Stop-level timeline of routed trips carrying an order created in the default period.
SELECT s.store_id, s.trip_id, s.item, s.order_id, s.order_store_id,
       t.created_at AS trip_created_at, o.created_at AS order_created_at, s.status, t.courier_name,
       CAST(trunc(epoch(o.picked_at - o.created_at) / 60) AS BIGINT) AS picking_min,
       CAST(trunc(epoch(s.delivered_at - o.created_at) / 60) AS BIGINT) AS total_min,
       CAST(trunc(epoch(s.delivered_at - t.departed_at) / 60) AS BIGINT) AS road_min,
       t.odometer_in - t.odometer_out AS odometer_km,
       CAST(CASE WHEN t.departed_at IS NULL OR t.returned_at IS NULL THEN 86399
            ELSE least(abs(epoch(t.returned_at - t.departed_at)), 86399) END AS BIGINT) AS clock_seconds,
       CAST(CASE WHEN t.route_seconds IS NOT NULL THEN least(t.route_seconds, 86399) END AS BIGINT) AS planned_seconds,
       CASE WHEN t.route_seconds = 0 THEN NULL
            ELSE abs(epoch(t.returned_at - t.departed_at)) / t.route_seconds END AS clock_ratio
FROM stops s
JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
WHERE t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL
  AND t.vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE model IS NOT NULL)
  AND o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
