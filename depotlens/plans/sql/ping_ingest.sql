-- Distinct valid pings with their capture date.
SELECT DISTINCT *, CAST(captured_at AS DATE) AS capture_date FROM tracker_pings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT (latitude = 0 AND longitude = 0) AND ignition_on IS NOT NULL
