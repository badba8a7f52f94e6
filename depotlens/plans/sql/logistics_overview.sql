-- Delivered stops of routed trips with an order in the period, positive minutes, per store.
WITH base AS (
    SELECT s.store_id, t.courier_id,
           CAST(trunc(epoch(s.delivered_at - o.created_at) / 60) AS BIGINT) AS total_min,
           CAST(trunc(epoch(o.picked_at - o.created_at) / 60) AS BIGINT) AS picking_min,
           t.route_meters / 1000.0 AS trip_km
    FROM stops s
    JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
    WHERE t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL AND s.status = 'ENTREGUE'
      AND o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
)
SELECT store_id, count(*) AS stops, count(DISTINCT courier_id) AS couriers, avg(total_min) AS mean_total_min,
       avg(trip_km) AS mean_trip_km,
       count(*) FILTER (WHERE trip_km <= 7) AS stops_up_to_7km,
       count(*) FILTER (WHERE trip_km > 7 AND trip_km <= 40) AS stops_7_to_40km,
       count(*) FILTER (WHERE trip_km > 40) AS stops_over_40km
FROM base WHERE picking_min > 0 AND total_min > 0
GROUP BY 1
