-- Trips and kilometres since each vehicle's last refuelling, and the price beside the month's median.
WITH fills AS (
    SELECT DISTINCT ON (refuel_id) refuel_id, vehicle_id, fueled_at,
           CASE WHEN litres_1 + coalesce(litres_2, 0) > 0
                THEN CAST(total AS DOUBLE) / CAST(litres_1 + coalesce(litres_2, 0) AS DOUBLE) END AS price
    FROM refuels WHERE vehicle_id IS NOT NULL
), spans AS (
    SELECT *, lag(fueled_at) OVER (PARTITION BY vehicle_id ORDER BY fueled_at, refuel_id) AS previous FROM fills
), usual AS (
    SELECT date_trunc('month', fueled_at) AS month, quantile_cont(price, 0.5) AS usual FROM fills GROUP BY 1
)
SELECT s.refuel_id, s.vehicle_id, s.fueled_at,
       CASE WHEN previous IS NOT NULL THEN (
           SELECT count(*) FROM trips t WHERE t.vehicle_id = s.vehicle_id AND t.departed_at >= s.previous AND t.departed_at < s.fueled_at
       ) END AS trips_since,
       CASE WHEN previous IS NOT NULL THEN (
           SELECT CAST(coalesce(sum(odometer_in - odometer_out), 0) AS BIGINT) FROM trips t
           WHERE t.vehicle_id = s.vehicle_id AND t.departed_at >= s.previous AND t.departed_at < s.fueled_at AND odometer_in >= odometer_out
       ) END AS km_since,
       s.price AS price_per_litre, CASE WHEN u.usual > 0 THEN 100 * (s.price / u.usual - 1) END AS price_gap_pct
FROM spans s LEFT JOIN usual u ON u.month = date_trunc('month', s.fueled_at)
