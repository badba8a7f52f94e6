-- Orders and fenced median minutes per store, metric, month and weekday of 2024.
WITH sel AS (
    SELECT order_id, store_id, created_at, picked_at, isodow(created_at) AS weekday, month(created_at) AS month
    FROM sales_orders
    WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01' AND isodow(created_at) <= 6
), carried AS (
    SELECT s.order_id, s.order_store_id, s.delivered_at, t.departed_at
    FROM stops s LEFT JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    WHERE s.sale_type = 'ROMANEIO'
), rows AS (
    SELECT store_id, weekday, month, 'picking' AS metric, CAST(trunc(epoch(picked_at - created_at) / 60) AS BIGINT) AS v FROM sel
    UNION ALL
    SELECT o.store_id, o.weekday, o.month, 'total', CAST(trunc(epoch(c.delivered_at - o.created_at) / 60) AS BIGINT)
    FROM sel o LEFT JOIN carried c ON c.order_id = o.order_id AND c.order_store_id = o.store_id
    UNION ALL
    SELECT o.store_id, o.weekday, o.month, 'road', CAST(trunc(epoch(c.delivered_at - c.departed_at) / 60) AS BIGINT)
    FROM sel o LEFT JOIN carried c ON c.order_id = o.order_id AND c.order_store_id = o.store_id
), q AS (
    SELECT store_id, metric, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM rows WHERE v > 0 GROUP BY 1, 2
), cells AS (
    SELECT r.store_id, r.metric, r.month, r.weekday, median(r.v) AS value
    FROM rows r JOIN q USING (store_id, metric)
    WHERE r.v > 0 AND r.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
    GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT store_id, 'orders', month, weekday, count(DISTINCT order_id) FROM sel GROUP BY 1, 3, 4
)
SELECT CAST(s.s AS BIGINT) AS store_id, mt.metric, CAST(m.m AS BIGINT) AS month, CAST(w.w AS BIGINT) AS weekday,
       CAST(coalesce(c.value, 0) AS DOUBLE) AS value
FROM range(1, 14) s(s) CROSS JOIN (VALUES ('orders'), ('picking'), ('total'), ('road')) mt(metric)
CROSS JOIN range(1, 13) m(m) CROSS JOIN range(1, 7) w(w)
LEFT JOIN cells c ON c.store_id = s.s AND c.metric = mt.metric AND c.month = m.m AND c.weekday = w.w
