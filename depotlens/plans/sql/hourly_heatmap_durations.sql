-- Median minutes per store, metric, weekday and business hour of 2024, fenced where the hour gate passes.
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
    SELECT store_id, weekday, hour, 'picking' AS metric,
           CAST(trunc(epoch(picked_at - created_at) / 60) AS BIGINT) AS v,
           coalesce(trunc(epoch(picked_at - created_at) / 60) > 0, false) AS counted
    FROM sel
    UNION ALL
    SELECT o.store_id, o.weekday, o.hour, 'total', CAST(trunc(epoch(c.delivered_at - o.created_at) / 60) AS BIGINT),
           c.delivered_at IS NOT NULL
    FROM sel o LEFT JOIN carried c ON c.order_id = o.order_id AND c.order_store_id = o.store_id
    UNION ALL
    SELECT o.store_id, o.weekday, o.hour, 'road', CAST(trunc(epoch(c.delivered_at - c.departed_at) / 60) AS BIGINT),
           c.delivered_at IS NOT NULL
    FROM sel o LEFT JOIN carried c ON c.order_id = o.order_id AND c.order_store_id = o.store_id
), gate AS (
    SELECT store_id, metric, count(DISTINCT hour) FILTER (WHERE counted) >= 5 AS pass FROM rows GROUP BY 1, 2
), q AS (
    SELECT store_id, metric, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM rows WHERE v > 0 GROUP BY 1, 2
), kept AS (
    SELECT r.* FROM rows r JOIN q USING (store_id, metric) JOIN gate g USING (store_id, metric)
    WHERE r.v > 0 AND (NOT g.pass OR r.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))
), med AS (SELECT store_id, metric, weekday, hour, median(v) AS m FROM kept GROUP BY 1, 2, 3, 4)
SELECT CAST(s.s AS BIGINT) AS store_id, mt.metric, CAST(w.w AS BIGINT) AS weekday, CAST(h.h AS BIGINT) AS hour,
       CAST(coalesce(med.m, 0) AS DOUBLE) AS median_min
FROM range(1, 14) s(s) CROSS JOIN (VALUES ('picking'), ('total'), ('road')) mt(metric)
CROSS JOIN range(1, 7) w(w) CROSS JOIN range(7, 20) h(h)
LEFT JOIN med ON med.store_id = s.s AND med.metric = mt.metric AND med.weekday = w.w AND med.hour = h.h
