-- Per store and normalised courier name: delivered routed stops and their means.
WITH base AS (
    SELECT s.store_id, upper(trim(t.courier_name)) AS courier,
           CAST(trunc(epoch(s.delivered_at - o.created_at) / 60) AS BIGINT) AS total_min,
           CAST(trunc(epoch(o.picked_at - o.created_at) / 60) AS BIGINT) AS picking_min,
           t.route_meters / 1000.0 AS trip_km, t.odometer_in - t.odometer_out AS odo
    FROM stops s
    JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
    WHERE t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL AND s.status = 'ENTREGUE'
      AND o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
), agg AS (
    SELECT store_id, courier, count(*) AS stops, avg(total_min) AS mt, avg(picking_min) AS mp, avg(trip_km) AS mk,
           CAST(sum(odo) AS BIGINT) AS odometer_km
    FROM base WHERE picking_min > 0 AND total_min > 0 AND courier IS NOT NULL
    GROUP BY 1, 2
)
SELECT store_id, courier, stops,
       CAST(round(CAST(mt AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_total_min,
       CAST(round(CAST(mp AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_picking_min,
       CAST(round(CAST(mk AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_trip_km,
       odometer_km,
       CASE WHEN round(CAST(mt AS DECIMAL(38,10))) = 0 THEN NULL
            ELSE CAST(round(CAST(60.0 / round(CAST(mt AS DECIMAL(38,10))) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS deliveries_per_hour
FROM agg
