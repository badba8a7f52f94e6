-- Newest valid ping per device by capture time, then receipt time.
WITH v AS (
    SELECT DISTINCT * FROM tracker_pings
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0) AND ignition_on IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY captured_at DESC, received_at DESC, latitude DESC, longitude DESC,
           speed_kmh DESC NULLS LAST, ignition_on DESC, is_plugged DESC NULLS LAST, driver_name DESC NULLS LAST, plate DESC) AS rn
    FROM v
)
SELECT device_id, plate, captured_at, received_at, latitude, longitude, speed_kmh, ignition_on, is_plugged, driver_name
FROM r WHERE rn = 1
