-- Deliveries within 40 minutes per store and trip month on a dense 13-store grid.
WITH tl AS (
    SELECT s.store_id, t.created_at AS trip_created_at,
           CAST(trunc(epoch(s.delivered_at - o.created_at) / 60) AS BIGINT) AS total_min
    FROM stops s
    JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
    WHERE t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL
      AND t.vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE model IS NOT NULL)
      AND o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
      AND s.status = 'ENTREGUE'
), cells AS (
    SELECT CAST(date_trunc('month', trip_created_at) AS DATE) AS month, store_id,
           count(total_min) AS delivered, count(*) FILTER (WHERE total_min <= 40) AS within_40
    FROM tl GROUP BY 1, 2
), grid AS (
    SELECT m.month, s.store_id FROM (SELECT DISTINCT month FROM cells) m, range(1, 14) s(store_id)
), dense AS (
    SELECT g.month, CAST(g.store_id AS BIGINT) AS store_id, CAST(coalesce(c.delivered, 0) AS BIGINT) AS delivered,
           CAST(coalesce(c.within_40, 0) AS BIGINT) AS within_40
    FROM grid g LEFT JOIN cells c ON c.month = g.month AND c.store_id = g.store_id
)
SELECT month, store_id, delivered, within_40,
       CASE WHEN delivered = 0 THEN 0.0 ELSE CAST(round(CAST(100.0 * within_40 / delivered AS DECIMAL(38,10)), 2) AS DOUBLE) END AS pct_within_40,
       CASE WHEN sum(delivered) OVER (PARTITION BY month) = 0 THEN 0.0
            ELSE CAST(round(CAST(100.0 * delivered / sum(delivered) OVER (PARTITION BY month) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS store_share_pct
FROM dense
