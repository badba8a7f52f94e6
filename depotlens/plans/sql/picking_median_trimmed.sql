-- Median picking minutes per order store, weekday and hour after the tile fence capped at 50.
WITH vals AS (
    SELECT o.store_id, isodow(o.created_at) AS weekday, hour(o.created_at) AS hour,
           CAST(trunc(epoch(o.picked_at - o.created_at) / 60) AS BIGINT) AS v
    FROM stops s JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
    WHERE o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
), tiled AS (
    SELECT *, ntile(4) OVER (PARTITION BY store_id, weekday, hour ORDER BY v ASC NULLS FIRST) AS tile FROM vals
), fence AS (
    SELECT store_id, weekday, hour, max(v) FILTER (WHERE tile = 1) AS q1, max(v) FILTER (WHERE tile = 3) AS q3,
           max(CASE WHEN tile = 1 THEN 1 ELSE 0 END) AS has1, max(CASE WHEN tile = 3 THEN 1 ELSE 0 END) AS has3
    FROM tiled GROUP BY 1, 2, 3
)
SELECT v.store_id, CAST(v.weekday AS BIGINT) AS weekday, CAST(v.hour AS BIGINT) AS hour,
       CAST(round(CAST(median(v.v) AS DECIMAL(38,10))) AS BIGINT) AS median_min
FROM vals v JOIN fence f ON f.store_id = v.store_id AND f.weekday = v.weekday AND f.hour = v.hour
WHERE f.q1 IS NOT NULL AND f.q3 IS NOT NULL AND v.v IS NOT NULL AND v.v <= least(f.q3 + 1.5 * (f.q3 - f.q1), 50)
GROUP BY 1, 2, 3
