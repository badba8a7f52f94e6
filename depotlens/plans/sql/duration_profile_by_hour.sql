-- Count, mean and median of total and picking minutes per store, trip hour and weekday (0 = all days).
WITH base AS (
    SELECT s.store_id, hour(t.created_at) AS hour, isodow(t.created_at) AS wd,
           CAST(trunc(epoch(s.delivered_at - o.created_at) / 60) AS BIGINT) AS total_min,
           CAST(trunc(epoch(o.picked_at - o.created_at) / 60) AS BIGINT) AS picking_min
    FROM stops s
    JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
    WHERE t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL AND s.status = 'ENTREGUE'
      AND o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
), vals AS (
    SELECT store_id, hour, wd, 'total' AS metric, total_min AS v FROM base WHERE picking_min > 0 AND total_min > 0
    UNION ALL
    SELECT store_id, hour, wd, 'picking', picking_min FROM base WHERE picking_min > 0 AND total_min > 0
), days AS (
    SELECT store_id, metric, 0 AS weekday, hour, v FROM vals
    UNION ALL
    SELECT store_id, metric, wd, hour, v FROM vals WHERE wd <= 6
)
SELECT store_id, metric, CAST(weekday AS BIGINT) AS weekday, CAST(hour AS BIGINT) AS hour, count(*) AS stops,
       avg(v) AS mean_min, CAST(median(v) AS DOUBLE) AS median_min
FROM days GROUP BY 1, 2, 3, 4
