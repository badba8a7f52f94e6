-- Delivered, failed and attempted delivery stops of routed trips per store and trip month.
WITH rows AS (
    SELECT s.store_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month, s.status,
           CASE WHEN t.departed_at IS NULL OR t.returned_at IS NULL THEN 86399
                ELSE least(abs(epoch(t.returned_at - t.departed_at)), 86399) END AS rt
    FROM stops s JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    WHERE s.kind = 'ENTREGA' AND t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01'
      AND t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL
      AND t.vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE model IS NOT NULL)
      AND s.status IN ('ENTREGUE', 'NAO_ENTREGUE')
), agg AS (
    SELECT store_id, month, count(*) FILTER (WHERE status = 'ENTREGUE') AS delivered,
           count(*) FILTER (WHERE status = 'NAO_ENTREGUE') AS failed,
           count(*) FILTER (WHERE status = 'ENTREGUE' AND rt <= 2400) AS delivered_within_40
    FROM rows GROUP BY 1, 2
)
SELECT store_id, month, delivered, failed, delivered + failed AS attempts,
       100.0 * delivered / (delivered + failed) AS delivered_pct, 100.0 * failed / (delivered + failed) AS failed_pct,
       delivered_within_40
FROM agg
