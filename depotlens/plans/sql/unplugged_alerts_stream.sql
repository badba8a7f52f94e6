-- Spells in which a device reported an unplugged tracker, with its last known place before.
WITH pings AS (SELECT DISTINCT * FROM tracker_pings),
moments AS (
    SELECT device_id, captured_at, bool_or(NOT is_plugged) AS unplugged, count_if(NOT is_plugged) AS pings
    FROM pings WHERE is_plugged IS NOT NULL GROUP BY ALL
), turns AS (
    SELECT *, unplugged AND NOT coalesce(lag(unplugged) OVER w, false) AS starts FROM moments
    WINDOW w AS (PARTITION BY device_id ORDER BY captured_at)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY device_id ORDER BY captured_at) AS spell FROM turns
), spells AS (
    SELECT device_id, min(captured_at) FILTER (unplugged) AS unplugged_at, min(captured_at) FILTER (NOT unplugged) AS replugged_at,
           CAST(sum(pings) AS BIGINT) AS pings
    FROM numbered WHERE spell > 0 GROUP BY device_id, spell
), places AS (
    SELECT s.device_id, s.unplugged_at, p.latitude, p.longitude,
           row_number() OVER (PARTITION BY s.device_id, s.unplugged_at ORDER BY p.captured_at DESC, p.received_at DESC, p.latitude DESC, p.longitude DESC) AS n
    FROM spells s JOIN pings p ON p.device_id = s.device_id AND p.captured_at <= s.unplugged_at
    WHERE p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180 AND NOT (p.latitude = 0 AND p.longitude = 0)
)
SELECT s.device_id, s.unplugged_at, s.replugged_at, s.pings, p.latitude, p.longitude
FROM spells s LEFT JOIN places p ON p.device_id = s.device_id AND p.unplugged_at = s.unplugged_at AND p.n = 1
