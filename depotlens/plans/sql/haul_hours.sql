-- Weekday-by-hour grids of short hauls within 40 minutes and of long hauls per store.
WITH base AS (
    SELECT s.store_id, t.created_at, CAST(trunc(epoch(s.delivered_at - o.created_at) / 60) AS BIGINT) AS total_min, t.route_meters
    FROM stops s JOIN trips t USING (trip_id, store_id)
    JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
    WHERE t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL AND s.status = 'ENTREGUE'
      AND o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01' AND epoch(o.picked_at - o.created_at) >= 60
), rows AS (
    SELECT store_id, CASE WHEN route_meters > 40000 THEN 'LONG' ELSE 'SHORT_WITHIN_40' END AS haul,
           isodow(created_at) AS weekday, hour(created_at) AS hour, total_min
    FROM base WHERE total_min > 0 AND (route_meters > 40000 OR route_meters <= 7000 AND total_min <= 40)
), grid AS (
    SELECT * FROM (SELECT DISTINCT store_id, haul, weekday FROM rows WHERE weekday < 7) JOIN (SELECT DISTINCT store_id, haul, hour FROM rows) USING (store_id, haul)
)
SELECT g.store_id, g.haul, g.weekday, g.hour, ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][g.weekday] AS weekday_name,
       count(r.total_min) AS stops, coalesce(median(r.total_min), 0) AS median_total_min
FROM grid g LEFT JOIN rows r USING (store_id, haul, weekday, hour) GROUP BY ALL
