-- Idle, engine and observed time per tracked vehicle, matched to trip couriers by driver name.
WITH p AS (
    SELECT DISTINCT * FROM tracker_pings WHERE captured_at >= TIMESTAMP '2023-01-01' AND captured_at < TIMESTAMP '2026-01-01'
), o AS (
    SELECT *, lag(captured_at) OVER w AS pc, lag(ignition_on) OVER w AS pi, lag(speed_kmh) OVER w AS ps, row_number() OVER w AS k
    FROM p
    WINDOW w AS (PARTITION BY device_id ORDER BY captured_at NULLS FIRST, received_at NULLS FIRST, latitude NULLS FIRST,
                 longitude NULLS FIRST, speed_kmh NULLS FIRST, ignition_on NULLS FIRST, is_plugged NULLS FIRST,
                 driver_name NULLS FIRST, plate NULLS FIRST)
), f AS (
    SELECT *, coalesce(ignition_on AND speed_kmh = 0, false) AS idle, coalesce(epoch(captured_at - pc) <= 300, false) AS linked,
           coalesce(pi AND ps = 0, false) AS prev_idle, epoch(captured_at - pc) AS gap
    FROM o
), g AS (
    SELECT *, sum(CASE WHEN idle AND NOT (linked AND prev_idle) THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS run_no
    FROM f
), runs AS (
    SELECT device_id, epoch(max(captured_at) - min(captured_at)) AS d FROM g WHERE idle GROUP BY device_id, run_no
    HAVING epoch(max(captured_at) - min(captured_at)) >= 180
), dev AS (
    SELECT device_id, sum(CASE WHEN linked THEN gap ELSE 0 END) AS obs, sum(CASE WHEN linked AND pi THEN gap ELSE 0 END) AS eng
    FROM f GROUP BY 1
), idle AS (SELECT device_id, sum(d) AS idle_s, count(*) AS runs FROM runs GROUP BY 1),
couriers AS (SELECT upper(trim(courier_name)) AS n, min(courier_id) AS courier_id FROM trips WHERE courier_name IS NOT NULL GROUP BY 1),
v AS (SELECT vehicle_id, plate, tracker.device_id AS device_id, tracker.last_driver_name AS driver FROM vehicles WHERE tracker IS NOT NULL)
SELECT v.vehicle_id, v.plate, v.driver, c.courier_id, coalesce(i.idle_s, 0) / 60.0 AS idle_minutes, coalesce(i.runs, 0) AS runs,
       d.eng / 60.0 AS engine_minutes, d.obs / 60.0 AS observed_minutes,
       CASE WHEN d.eng = 0 THEN NULL ELSE CAST(round(CAST(100.0 * coalesce(i.idle_s, 0) / d.eng AS DECIMAL(38,10)), 2) AS DOUBLE) END AS idle_pct,
       CASE WHEN d.obs = 0 THEN NULL ELSE CAST(round(CAST(100.0 * d.eng / d.obs AS DECIMAL(38,10)), 2) AS DOUBLE) END AS engine_use_pct
FROM v JOIN dev d ON d.device_id = v.device_id LEFT JOIN idle i ON i.device_id = v.device_id
LEFT JOIN couriers c ON c.n = upper(trim(v.driver))
