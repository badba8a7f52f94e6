-- Idle-engine runs of at least 180 s: chains of linked (<= 300 s) pings with ignition on and speed 0.
WITH p AS (
    SELECT DISTINCT * FROM tracker_pings WHERE captured_at >= TIMESTAMP '2023-01-01' AND captured_at < TIMESTAMP '2026-01-01'
), o AS (
    SELECT *, lag(captured_at) OVER w AS pc, lag(ignition_on) OVER w AS pi, lag(speed_kmh) OVER w AS ps,
           row_number() OVER w AS k
    FROM p
    WINDOW w AS (PARTITION BY device_id ORDER BY captured_at NULLS FIRST, received_at NULLS FIRST, latitude NULLS FIRST,
                 longitude NULLS FIRST, speed_kmh NULLS FIRST, ignition_on NULLS FIRST, is_plugged NULLS FIRST,
                 driver_name NULLS FIRST, plate NULLS FIRST)
), f AS (
    SELECT *, coalesce(ignition_on AND speed_kmh = 0, false) AS idle, coalesce(epoch(captured_at - pc) <= 300, false) AS linked,
           coalesce(pi AND ps = 0, false) AS prev_idle
    FROM o
), g AS (
    SELECT *, sum(CASE WHEN idle AND NOT (linked AND prev_idle) THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS run_no
    FROM f
)
SELECT device_id, min(captured_at) AS started_at, max(captured_at) AS ended_at,
       CAST(epoch(max(captured_at) - min(captured_at)) AS BIGINT) AS duration_s, count(*) AS pings
FROM g WHERE idle GROUP BY device_id, run_no
HAVING epoch(max(captured_at) - min(captured_at)) >= 180
