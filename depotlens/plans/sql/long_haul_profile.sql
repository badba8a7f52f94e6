-- Long-haul delivered stops per store and courier, with a '*' total per store.
WITH base AS (
    SELECT s.store_id, upper(trim(t.courier_name)) AS courier,
           CAST(trunc(epoch(s.delivered_at - o.created_at) / 60) AS BIGINT) AS total_min,
           CAST(trunc(epoch(o.picked_at - o.created_at) / 60) AS BIGINT) AS picking_min,
           t.route_meters / 1000.0 AS trip_km
    FROM stops s
    JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
    WHERE t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL AND s.status = 'ENTREGUE'
      AND o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
), far AS (SELECT * FROM base WHERE picking_min > 0 AND total_min > 0 AND trip_km > 40)
SELECT store_id, courier, count(*) AS stops,
       CAST(round(CAST(avg(total_min) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_total_min,
       CAST(round(CAST(avg(trip_km) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_trip_km
FROM far GROUP BY 1, 2
UNION ALL
SELECT store_id, '*', count(*), CAST(round(CAST(avg(total_min) AS DECIMAL(38,10)), 2) AS DOUBLE),
       CAST(round(CAST(avg(trip_km) AS DECIMAL(38,10)), 2) AS DOUBLE)
FROM far GROUP BY 1
