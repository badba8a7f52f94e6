-- Distinct orders and untrimmed median minutes per store, metric, month and weekday of 2024.
WITH sel AS (
    SELECT order_id, store_id, created_at, picked_at, isodow(created_at) AS weekday, month(created_at) AS month
    FROM sales_orders
    WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01' AND isodow(created_at) <= 6
), carried AS (
    SELECT s.order_id, s.order_store_id, s.delivered_at, t.departed_at
    FROM stops s LEFT JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    WHERE s.sale_type = 'ROMANEIO'
), rows AS (
    SELECT order_id, store_id, weekday, month, 'picking' AS metric, CAST(trunc(epoch(picked_at - created_at) / 60) AS BIGINT) AS v FROM sel
    UNION ALL
    SELECT o.order_id, o.store_id, o.weekday, o.month, 'total', CAST(trunc(epoch(c.delivered_at - o.created_at) / 60) AS BIGINT)
    FROM sel o LEFT JOIN carried c ON c.order_id = o.order_id AND c.order_store_id = o.store_id
    UNION ALL
    SELECT o.order_id, o.store_id, o.weekday, o.month, 'road', CAST(trunc(epoch(c.delivered_at - c.departed_at) / 60) AS BIGINT)
    FROM sel o LEFT JOIN carried c ON c.order_id = o.order_id AND c.order_store_id = o.store_id
), known AS (SELECT store_id, metric, count(v) > 0 AS has FROM rows GROUP BY 1, 2)
SELECT r.store_id, r.metric, CAST(r.month AS BIGINT) AS month, CAST(r.weekday AS BIGINT) AS weekday,
       count(DISTINCT r.order_id) AS orders,
       CAST(CASE WHEN bool_or(k.has) THEN median(r.v) ELSE 0 END AS DOUBLE) AS median_min
FROM rows r JOIN known k USING (store_id, metric)
WHERE NOT k.has OR r.v > 0
GROUP BY 1, 2, 3, 4
