-- Stops within and over 40 minutes on trips up to 7 km, per store and class.
WITH base AS (
    SELECT s.store_id,
           CAST(trunc(epoch(s.delivered_at - o.created_at) / 60) AS BIGINT) AS total_min,
           CAST(trunc(epoch(o.picked_at - o.created_at) / 60) AS BIGINT) AS picking_min,
           t.route_meters / 1000.0 AS trip_km
    FROM stops s
    JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
    WHERE t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL AND s.status = 'ENTREGUE'
      AND o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
), short AS (
    SELECT *, CASE WHEN total_min <= 40 THEN 'WITHIN_40' ELSE 'OVER_40' END AS class
    FROM base WHERE picking_min > 0 AND total_min > 0 AND trip_km <= 7
), per AS (
    SELECT store_id, class, count(*) AS stops,
           CAST(round(CAST(avg(total_min) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_total_min,
           CAST(round(CAST(median(total_min) AS DECIMAL(38,10)), 2) AS DOUBLE) AS median_total_min,
           CAST(round(CAST(avg(trip_km) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_trip_km
    FROM short GROUP BY 1, 2
)
SELECT *, CAST(round(CAST(100.0 * sum(CASE WHEN class = 'WITHIN_40' THEN stops ELSE 0 END) OVER (PARTITION BY store_id)
                  / sum(stops) OVER (PARTITION BY store_id) AS DECIMAL(38,10)), 2) AS DOUBLE) AS pct_met
FROM per
