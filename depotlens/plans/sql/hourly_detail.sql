-- Distinct orders and untrimmed medians per store, metric, date and business hour of 2024.
WITH sel AS (
    SELECT order_id, store_id, created_at, picked_at, isodow(created_at) AS weekday, hour(created_at) AS hour
    FROM sales_orders
    WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
      AND isodow(created_at) <= 6 AND hour(created_at) BETWEEN 7 AND 19
), carried AS (
    SELECT s.order_id, s.order_store_id, s.delivered_at, t.departed_at
    FROM stops s LEFT JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    WHERE s.sale_type = 'ROMANEIO'
), rows AS (
    SELECT order_id, store_id, created_at, weekday, hour, 'picking' AS metric,
           CAST(trunc(epoch(picked_at - created_at) / 60) AS BIGINT) AS v,
           coalesce(trunc(epoch(picked_at - created_at) / 60) > 0, false) AS counted
    FROM sel
    UNION ALL
    SELECT o.order_id, o.store_id, o.created_at, o.weekday, o.hour, 'total',
           CAST(trunc(epoch(c.delivered_at - o.created_at) / 60) AS BIGINT), c.delivered_at IS NOT NULL
    FROM sel o LEFT JOIN carried c ON c.order_id = o.order_id AND c.order_store_id = o.store_id
    UNION ALL
    SELECT o.order_id, o.store_id, o.created_at, o.weekday, o.hour, 'road',
           CAST(trunc(epoch(c.delivered_at - c.departed_at) / 60) AS BIGINT), c.delivered_at IS NOT NULL
    FROM sel o LEFT JOIN carried c ON c.order_id = o.order_id AND c.order_store_id = o.store_id
), gate AS (
    SELECT store_id, metric, count(DISTINCT hour) FILTER (WHERE counted) >= 5 AS pass FROM rows GROUP BY 1, 2
), all_rows AS (
    SELECT r.order_id, r.store_id, r.created_at, r.weekday, r.hour, r.metric, r.v, g.pass FROM rows r JOIN gate g USING (store_id, metric)
    UNION ALL
    SELECT order_id, store_id, created_at, weekday, hour, 'orders', NULL, false FROM sel
)
SELECT store_id, metric, CAST(created_at AS DATE) AS date,
       CAST(CASE WHEN isoyear(created_at) < year(created_at) THEN 0 WHEN isoyear(created_at) > year(created_at) THEN 53
            ELSE weekofyear(created_at) END AS BIGINT) AS week,
       CAST(weekday AS BIGINT) AS weekday, CAST(hour AS BIGINT) AS hour, count(DISTINCT order_id) AS orders,
       CAST(CASE WHEN bool_or(pass) THEN median(v) END AS DOUBLE) AS median_min
FROM all_rows WHERE NOT pass OR v IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
