-- Trips beside the position reports of their vehicle's tracker between departure and return.
WITH pings AS (SELECT DISTINCT * FROM tracker_pings),
found AS (
    SELECT t.trip_id, t.store_id, t.courier_name, p.*,
           p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180
               AND NOT (p.latitude = 0 AND p.longitude = 0) AS fix
    FROM trips t JOIN vehicles v ON v.vehicle_id = t.vehicle_id
    JOIN pings p ON p.device_id = v.tracker.device_id AND p.captured_at BETWEEN t.departed_at AND t.returned_at
), steps AS (
    SELECT trip_id, store_id, latitude, longitude, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
    FROM found WHERE fix
    WINDOW w AS (PARTITION BY trip_id, store_id ORDER BY captured_at, received_at, latitude, longitude)
), km AS (
    SELECT trip_id, store_id,
           sum(2 * 6371 * asin(sqrt(pow(sin(radians(latitude - lat0) / 2), 2)
               + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon0) / 2), 2)))) AS gps_km
    FROM steps GROUP BY ALL
), totals AS (
    SELECT trip_id, store_id, count(*) AS pings, max(speed_kmh) AS max_speed_kmh,
           bool_or(upper(trim(driver_name, ' ')) <> upper(trim(courier_name, ' '))) AS other_driver
    FROM found GROUP BY ALL
)
SELECT t.trip_id, t.store_id, coalesce(s.pings, 0) AS pings, t.odometer_in - t.odometer_out AS odometer_km,
       k.gps_km, s.max_speed_kmh, s.other_driver
FROM trips t LEFT JOIN totals s USING (trip_id, store_id) LEFT JOIN km k USING (trip_id, store_id)
