-- Drives seen by the trackers, beside the trips of their vehicles.
WITH pings AS (SELECT DISTINCT * FROM tracker_pings),
gaps AS (
    SELECT *, captured_at - lag(captured_at) OVER (PARTITION BY device_id ORDER BY captured_at) <= INTERVAL 300 SECOND AS linked
    FROM pings
), runs AS (
    SELECT *, max(CASE WHEN linked THEN NULL ELSE captured_at END) OVER (PARTITION BY device_id ORDER BY captured_at) AS started_at,
           coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0), false) AS fix
    FROM gaps
), steps AS (
    SELECT device_id, started_at, latitude, longitude, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
    FROM runs WHERE fix
    WINDOW w AS (PARTITION BY device_id, started_at ORDER BY captured_at, received_at, latitude, longitude)
), km AS (
    SELECT device_id, started_at,
           sum(2 * 6371 * asin(sqrt(pow(sin(radians(latitude - lat0) / 2), 2)
               + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon0) / 2), 2)))) AS gps_km
    FROM steps GROUP BY ALL
), drives AS (
    SELECT device_id, started_at, max(captured_at) AS ended_at, max(speed_kmh) AS max_speed_kmh
    FROM runs GROUP BY ALL HAVING max(speed_kmh) > 0
), own AS (
    SELECT v.tracker.device_id AS device_id, t.* FROM trips t JOIN vehicles v ON v.vehicle_id = t.vehicle_id
)
SELECT d.device_id, d.started_at, d.ended_at, k.gps_km, d.max_speed_kmh,
       CASE WHEN EXISTS (SELECT 1 FROM own o WHERE o.device_id = d.device_id AND o.departed_at <= o.returned_at
                         AND o.departed_at <= d.ended_at AND o.returned_at >= d.started_at) THEN 'TRIP'
            WHEN EXISTS (SELECT 1 FROM own o WHERE o.device_id = d.device_id AND o.created_at::DATE = d.started_at::DATE
                         AND (o.departed_at <= o.returned_at) IS NOT TRUE) THEN 'UNCLEAR'
            ELSE 'NO_TRIP' END AS dispatch
FROM drives d LEFT JOIN km k USING (device_id, started_at)
