-- Late deliveries by the phase that took longest.
WITH late AS (
    SELECT t.store_id, date_trunc('month', t.created_at)::DATE AS month,
           epoch_us(o.picked_at) - epoch_us(o.created_at) AS p,
           epoch_us(t.departed_at) - epoch_us(o.picked_at) AS w,
           epoch_us(s.delivered_at) - epoch_us(t.departed_at) AS r
    FROM stops s
    JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    JOIN sales_orders o ON o.order_id = s.order_id AND o.store_id = s.order_store_id
    WHERE s.sale_type = 'ROMANEIO' AND s.status = 'ENTREGUE'
      AND t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01'
      AND epoch_us(s.delivered_at) - epoch_us(o.created_at) >= 41 * 60000000::BIGINT
), named AS (
    SELECT store_id, month,
           CASE WHEN (p >= 0 AND w >= 0 AND r >= 0) IS NOT TRUE THEN 'UNCLEAR'
                WHEN p >= w AND p >= r THEN 'PICKING' WHEN w >= r THEN 'WAITING' ELSE 'ROAD' END AS cause,
           CASE cause WHEN 'PICKING' THEN p WHEN 'WAITING' THEN w WHEN 'ROAD' THEN r END / 60000000 AS minutes
    FROM late
)
SELECT store_id, month, cause, count(*) AS late_stops,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY store_id, month) AS share_pct, avg(minutes) AS mean_cause_min
FROM named GROUP BY store_id, month, cause
