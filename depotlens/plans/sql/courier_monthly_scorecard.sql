-- Per normalised courier and trip month: trips, delivery stops, success and minutes within 40.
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
