-- Orders per store on the Monday-Saturday by 7-19 grid of 2024.
WITH sel AS (
    SELECT order_id, store_id, isodow(created_at) AS weekday, hour(created_at) AS hour FROM sales_orders
    WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2025-01-01'
      AND isodow(created_at) <= 6 AND hour(created_at) BETWEEN 7 AND 19
), counts AS (
    SELECT store_id, weekday, hour, count(DISTINCT (order_id, store_id)) AS orders FROM sel GROUP BY 1, 2, 3
)
SELECT CAST(s.s AS BIGINT) AS store_id, CAST(w.w AS BIGINT) AS weekday, CAST(h.h AS BIGINT) AS hour,
       CAST(coalesce(c.orders, 0) AS BIGINT) AS orders
FROM range(1, 14) s(s), range(1, 7) w(w), range(7, 20) h(h)
LEFT JOIN counts c ON c.store_id = s.s AND c.weekday = w.w AND c.hour = h.h
