-- Litres per 100 km and money per km per registered vehicle and month, with stated consumption.
WITH fuel AS (
    SELECT vehicle_id, CAST(date_trunc('month', fueled_at) AS DATE) AS month,
           sum(coalesce(litres_1, 0) + coalesce(litres_2, 0)) AS litres, sum(total) AS value
    FROM (SELECT DISTINCT * FROM refuels WHERE fueled_at >= TIMESTAMP '2023-01-01' AND fueled_at < TIMESTAMP '2026-01-01')
    GROUP BY 1, 2
), km AS (
    SELECT vehicle_id, CAST(date_trunc('month', created_at) AS DATE) AS month, sum(odometer_in - odometer_out) AS km
    FROM trips WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
      AND odometer_in - odometer_out >= 0
    GROUP BY 1, 2
), rows AS (
    SELECT coalesce(f.vehicle_id, k.vehicle_id) AS vehicle_id, coalesce(f.month, k.month) AS month,
           CAST(coalesce(f.litres, 0) AS DECIMAL(18,2)) AS litres, CAST(coalesce(f.value, 0) AS DECIMAL(18,2)) AS value,
           CAST(coalesce(k.km, 0) AS BIGINT) AS km
    FROM fuel f FULL JOIN km k ON k.vehicle_id = f.vehicle_id AND k.month = f.month
)
SELECT r.vehicle_id, v.plate, r.month, r.litres, r.value, r.km,
       CASE WHEN r.km > 0 THEN 100.0 * CAST(r.litres AS DOUBLE) / r.km END AS litres_per_100km,
       CASE WHEN r.km > 0 THEN CAST(r.value AS DOUBLE) / r.km END AS cost_per_km,
       CASE WHEN regexp_full_match(v.tracker.fuel.consumption_per_km, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
            THEN CAST(trim(v.tracker.fuel.consumption_per_km) AS DOUBLE) END AS stated_consumption
FROM rows r JOIN vehicles v ON v.vehicle_id = r.vehicle_id
