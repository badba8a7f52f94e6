-- Idle-engine minutes per courier and month beside trips, deliveries and success.
WITH runs AS (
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
), card AS (
    WITH t AS (
        SELECT trip_id, store_id, upper(trim(courier_name)) AS courier, CAST(date_trunc('month', created_at) AS DATE) AS month
        FROM trips
        WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
          AND courier_name IS NOT NULL AND trim(courier_name) <> ''
    ), tc AS (SELECT courier, month, count(*) AS trips FROM t GROUP BY 1, 2),
    s AS (
        SELECT t.courier, t.month, st.status,
               CAST(trunc(epoch(st.delivered_at - o.created_at) / 60) AS BIGINT) AS total_min
        FROM stops st JOIN t ON t.trip_id = st.trip_id AND t.store_id = st.store_id
        LEFT JOIN sales_orders o ON st.sale_type = 'ROMANEIO' AND o.order_id = st.order_id AND o.store_id = st.order_store_id
        WHERE st.kind = 'ENTREGA'
    ), ss AS (
        SELECT courier, month, count(*) AS stops, count(*) FILTER (WHERE status = 'ENTREGUE') AS delivered,
               count(*) FILTER (WHERE status = 'NAO_ENTREGUE') AS failed,
               count(*) FILTER (WHERE status = 'ENTREGUE' AND total_min <= 40) AS w,
               count(total_min) FILTER (WHERE status = 'ENTREGUE') AS n,
               median(total_min) FILTER (WHERE status = 'ENTREGUE') AS med
        FROM s GROUP BY 1, 2
    )
    SELECT tc.courier, tc.month, tc.trips, coalesce(ss.stops, 0) AS stops, coalesce(ss.delivered, 0) AS delivered,
           coalesce(ss.failed, 0) AS failed,
           CASE WHEN coalesce(ss.delivered, 0) + coalesce(ss.failed, 0) = 0 THEN NULL
                ELSE CAST(round(CAST(100.0 * ss.delivered / (ss.delivered + ss.failed) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS success_pct,
           CASE WHEN coalesce(ss.n, 0) = 0 THEN NULL
                ELSE CAST(round(CAST(100.0 * ss.w / ss.n AS DECIMAL(38,10)), 2) AS DOUBLE) END AS within_40_pct,
           CAST(ss.med AS DOUBLE) AS median_total_min
    FROM tc LEFT JOIN ss USING (courier, month)
), drivers AS (
    SELECT device_id, captured_at AS started_at, min(upper(trim(driver_name))) AS courier FROM tracker_pings
    WHERE trim(driver_name) <> '' GROUP BY 1, 2
), idle AS (
    SELECT d.courier, CAST(date_trunc('month', r.started_at) AS DATE) AS month, sum(r.duration_s) / 60.0 AS idle_minutes,
           count(*) AS idle_runs
    FROM runs r JOIN drivers d USING (device_id, started_at) GROUP BY 1, 2
)
SELECT coalesce(c.courier, i.courier) AS courier, coalesce(c.month, i.month) AS month, coalesce(c.trips, 0) AS trips,
       coalesce(c.delivered, 0) AS delivered, c.success_pct, coalesce(i.idle_minutes, 0.0) AS idle_minutes,
       coalesce(i.idle_runs, 0) AS idle_runs,
       CASE WHEN coalesce(c.delivered, 0) > 0 THEN coalesce(i.idle_minutes, 0.0) / c.delivered END AS idle_minutes_per_delivery
FROM card c FULL JOIN idle i ON i.courier = c.courier AND i.month = c.month
