-- Monthly median picking minutes per order store with missing times sorted first.
WITH vals AS (
    SELECT o.store_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month,
           CAST(trunc(epoch(o.picked_at - o.created_at) / 60) AS BIGINT) AS v
    FROM stops s JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
    WHERE o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, month ORDER BY v ASC NULLS FIRST) AS r,
           count(*) OVER (PARTITION BY store_id, month) AS n
    FROM vals
)
SELECT store_id, month,
       CAST(coalesce(round(CAST(avg(v) FILTER (WHERE r = (n + 1) // 2 OR r = (n + 2) // 2) AS DECIMAL(38,10))), 0) AS BIGINT) AS median_min
FROM ranked GROUP BY 1, 2
