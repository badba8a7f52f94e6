-- Mean road minutes and counts of near and far customer stops per store and trip month.
WITH rows AS (
    SELECT s.store_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month,
           CAST(trunc(epoch(s.delivered_at - t.departed_at) / 60) AS BIGINT) AS road_min,
           round(CAST(s.route_meters AS DECIMAL(38,10)) / 1000) < 7 AS near
    FROM stops s JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    WHERE t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01'
      AND s.delivered_at IS NOT NULL AND s.route_meters IS NOT NULL AND s.sale_type = 'ROMANEIO'
      AND NOT (upper(s.buyer_name) LIKE 'OWN COMPANY%')
)
SELECT store_id, month,
       CAST(coalesce(round(CAST(avg(road_min) FILTER (WHERE near) AS DECIMAL(38,10))), 0) AS BIGINT) AS near_mean_min,
       CAST(coalesce(round(CAST(avg(road_min) FILTER (WHERE NOT near) AS DECIMAL(38,10))), 0) AS BIGINT) AS far_mean_min,
       count(*) FILTER (WHERE near) AS near_stops, count(*) FILTER (WHERE NOT near) AS far_stops
FROM rows GROUP BY 1, 2
