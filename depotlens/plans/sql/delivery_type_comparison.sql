-- Customer and route stops, tied purchase orders and fast short deliveries per store and month.
WITH st AS (
    SELECT s.store_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month,
           CASE WHEN s.party_name IS NOT NULL AND NOT (upper(s.party_name) LIKE 'OWN COMPANY%') THEN 'CUSTOMER' ELSE 'ROUTE' END AS audience
    FROM stops s JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    WHERE t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01'
), aud AS (
    SELECT store_id, month, count(*) FILTER (WHERE audience = 'CUSTOMER') AS customers,
           count(*) FILTER (WHERE audience = 'ROUTE') AS route
    FROM st GROUP BY 1, 2
), tied AS (
    SELECT o.store_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month, count(*) AS tied
    FROM sales_orders o JOIN (SELECT DISTINCT order_id, order_store_id, purchase_order_id, store_id FROM purchase_order_lines) p
      ON p.order_id = o.order_id AND p.order_store_id = o.store_id
    WHERE o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
    GROUP BY 1, 2
), fast AS (
    SELECT s.store_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month, count(*) AS fast_short
    FROM stops s JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
    WHERE t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL
      AND t.vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE model IS NOT NULL)
      AND o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
      AND s.status = 'ENTREGUE' AND t.odometer_in - t.odometer_out <= 7
      AND CAST(trunc(epoch(s.delivered_at - o.created_at) / 60) AS BIGINT) <= 40
    GROUP BY 1, 2
), keys AS (SELECT store_id, month FROM aud UNION SELECT store_id, month FROM tied)
SELECT k.store_id, k.month, coalesce(a.customers, 0) AS customers, coalesce(a.route, 0) AS route,
       coalesce(ti.tied, 0) AS tied, coalesce(f.fast_short, 0) AS fast_short,
       coalesce(a.customers, 0) + coalesce(a.route, 0) + coalesce(ti.tied, 0) AS total
FROM keys k LEFT JOIN aud a USING (store_id, month) LEFT JOIN tied ti USING (store_id, month)
LEFT JOIN fast f USING (store_id, month)
