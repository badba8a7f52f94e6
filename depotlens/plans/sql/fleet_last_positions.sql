-- Last located ping per tracked vehicle's device.
WITH located AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY captured_at DESC, received_at DESC) AS rn
    FROM tracker_pings WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT v.vehicle_id, CASE WHEN len(v.tracker.groups) > 0 THEN v.tracker.groups[1] END AS group_name, v.plate,
       l.latitude, l.longitude, l.speed_kmh, l.ignition_on, l.is_plugged, l.captured_at
FROM vehicles v JOIN located l ON l.device_id = v.tracker.device_id AND l.rn = 1
WHERE v.tracker IS NOT NULL
