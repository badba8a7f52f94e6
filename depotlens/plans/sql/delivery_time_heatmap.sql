-- Mean near and far road minutes per store, weekday and hour of trip creation.
WITH rows AS (
    SELECT s.store_id, isodow(t.created_at) AS weekday, hour(t.created_at) AS hour,
           CAST(trunc(epoch(s.delivered_at - t.departed_at) / 60) AS BIGINT) AS road_min,
           round(CAST(s.route_meters AS DECIMAL(38,10)) / 1000) < 7 AS near
    FROM stops s JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    WHERE t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01'
      AND s.delivered_at IS NOT NULL AND s.route_meters IS NOT NULL AND s.sale_type = 'ROMANEIO'
      AND NOT (upper(s.buyer_name) LIKE 'OWN COMPANY%')
), cells AS (
    SELECT store_id, weekday, hour,
           CAST(coalesce(round(CAST(avg(road_min) FILTER (WHERE near) AS DECIMAL(38,10))), 0) AS BIGINT) AS near_mean_min,
           CAST(coalesce(round(CAST(avg(road_min) FILTER (WHERE NOT near) AS DECIMAL(38,10))), 0) AS BIGINT) AS far_mean_min
    FROM rows WHERE weekday <= 6 GROUP BY 1, 2, 3
), grid AS (SELECT DISTINCT store_id, hour FROM rows)
SELECT g.store_id, CAST(w.w AS BIGINT) AS weekday, CAST(g.hour AS BIGINT) AS hour,
       coalesce(c.near_mean_min, 0) AS near_mean_min, coalesce(c.far_mean_min, 0) AS far_mean_min
FROM grid g CROSS JOIN range(1, 7) w(w)
LEFT JOIN cells c ON c.store_id = g.store_id AND c.weekday = w.w AND c.hour = g.hour
