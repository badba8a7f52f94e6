-- Delivered and failed stops on round trips of at most 40 minutes per month, store and plate.
WITH rows AS (
    SELECT s.store_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month, s.status, v.plate
    FROM stops s JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    JOIN vehicles v ON v.vehicle_id = t.vehicle_id AND v.model IS NOT NULL
    WHERE s.kind = 'ENTREGA' AND t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01'
      AND t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL
      AND s.status IN ('ENTREGUE', 'NAO_ENTREGUE')
      AND (CASE WHEN t.departed_at IS NULL OR t.returned_at IS NULL THEN 86399
                ELSE least(abs(epoch(t.returned_at - t.departed_at)), 86399) END) <= 2400
), agg AS (
    SELECT month, store_id, plate, count(*) FILTER (WHERE status = 'ENTREGUE') AS delivered,
           count(*) FILTER (WHERE status = 'NAO_ENTREGUE') AS failed
    FROM rows GROUP BY 1, 2, 3
)
SELECT month, store_id, plate, delivered, failed,
       100.0 * delivered / (delivered + failed) AS delivered_pct, 100.0 * failed / (delivered + failed) AS failed_pct
FROM agg
