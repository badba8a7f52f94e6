-- Orders, tied-sale share, service level, cost per delivery and fuel cost per store and month.
WITH mix AS (
    WITH q AS (
        SELECT order_id, store_id, created_at, operation_id FROM sales_orders
        WHERE status = 'FECHADO' AND created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
    ), lines AS (
        SELECT q.store_id, q.order_id, q.created_at, i.product_id, i.quantity, i.unit_price,
               CASE WHEN q.operation_id = 45 THEN 'FUTURA' ELSE 'PRONTA_ENTREGA' END AS mode
        FROM sales_order_items i JOIN q ON q.order_id = i.order_id AND q.store_id = i.store_id
        WHERE q.operation_id IN (1, 2, 3, 45) AND i.product_id IN (SELECT product_id FROM products)
        UNION
        SELECT q.store_id, q.order_id, q.created_at, p.product_id, p.quantity, p.resale_price, 'CASADA'
        FROM purchase_order_lines p JOIN q ON q.order_id = p.order_id AND q.store_id = p.order_store_id
        WHERE p.product_id IN (SELECT product_id FROM products)
    ), labelled AS (
        SELECT store_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
               CASE WHEN bool_or(mode = 'CASADA') OVER (PARTITION BY store_id, order_id) THEN 'CASADA' ELSE mode END AS mode
        FROM lines
    ), counts AS (SELECT store_id, month, mode, count(*) AS lines FROM labelled GROUP BY 1, 2, 3),
    cells AS (
        SELECT c.store_id, c.month, m.mode FROM (SELECT DISTINCT store_id, month FROM counts) c,
            (VALUES ('PRONTA_ENTREGA'), ('CASADA'), ('FUTURA')) m(mode)
    ), dense AS (
        SELECT c.store_id, c.month, c.mode, CAST(coalesce(n.lines, 0) AS BIGINT) AS lines
        FROM cells c LEFT JOIN counts n ON n.store_id = c.store_id AND n.month = c.month AND n.mode = c.mode
    )
    SELECT store_id, month, mode, lines, CAST(sum(lines) OVER (PARTITION BY store_id, month) AS BIGINT) AS total_lines,
           CAST(round(CAST(100.0 * lines / sum(lines) OVER (PARTITION BY store_id, month) AS DECIMAL(38,10)), 2) AS DOUBLE) AS pct
    FROM dense
),
sla AS (
    WITH tl AS (
        SELECT s.store_id, t.created_at AS trip_created_at,
               CAST(trunc(epoch(s.delivered_at - o.created_at) / 60) AS BIGINT) AS total_min
        FROM stops s
        JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
        JOIN sales_orders o ON s.sale_type = 'ROMANEIO' AND o.order_id = s.order_id AND o.store_id = s.order_store_id
        WHERE t.route_meters IS NOT NULL AND t.courier_id IS NOT NULL
          AND t.vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE model IS NOT NULL)
          AND o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
          AND s.status = 'ENTREGUE'
    ), cells AS (
        SELECT CAST(date_trunc('month', trip_created_at) AS DATE) AS month, store_id,
               count(total_min) AS delivered, count(*) FILTER (WHERE total_min <= 40) AS within_40
        FROM tl GROUP BY 1, 2
    ), grid AS (
        SELECT m.month, s.store_id FROM (SELECT DISTINCT month FROM cells) m, range(1, 14) s(store_id)
    ), dense AS (
        SELECT g.month, CAST(g.store_id AS BIGINT) AS store_id, CAST(coalesce(c.delivered, 0) AS BIGINT) AS delivered,
               CAST(coalesce(c.within_40, 0) AS BIGINT) AS within_40
        FROM grid g LEFT JOIN cells c ON c.month = g.month AND c.store_id = g.store_id
    )
    SELECT month, store_id, delivered, within_40,
           CASE WHEN delivered = 0 THEN 0.0 ELSE CAST(round(CAST(100.0 * within_40 / delivered AS DECIMAL(38,10)), 2) AS DOUBLE) END AS pct_within_40,
           CASE WHEN sum(delivered) OVER (PARTITION BY month) = 0 THEN 0.0
                ELSE CAST(round(CAST(100.0 * delivered / sum(delivered) OVER (PARTITION BY month) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS store_share_pct
    FROM dense
),
cpd AS (
    WITH courier AS (
        SELECT store_id, CAST(date_trunc('month', paid_at) AS DATE) AS month, sum(amount) AS courier_cost
        FROM expenses
        WHERE cost_center_id = 14 AND upper(payee) = 'OWN COMPANY (COURIERS)'
          AND paid_at >= TIMESTAMP '2023-01-01' AND paid_at < TIMESTAMP '2026-01-01'
        GROUP BY 1, 2
    ), alloc AS (
        SELECT invoice_id, store_id AS invoice_store_id, created_at, unnest(allocations) AS a
        FROM purchase_invoices
        WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
    ), vs AS (
        SELECT vehicle_id, unnest(store_ids) AS store_id FROM vehicles
    ), fleet_rows AS (
        SELECT DISTINCT vs.store_id, al.invoice_id, al.invoice_store_id, al.a['asset_id'] AS asset_id,
               al.a['amount'] AS amount, al.a['description'] AS description,
               CAST(date_trunc('month', al.created_at) AS DATE) AS month
        FROM alloc al JOIN vs ON al.a['vehicle_id'] = vs.vehicle_id
        WHERE upper(al.a['description']) LIKE '%FROTA%'
    ), fleet AS (
        SELECT store_id, month, sum(amount) AS fleet_cost FROM fleet_rows GROUP BY 1, 2
    ), items AS (
        SELECT trip_id, store_id, sum(item) AS items FROM stops
        WHERE route_meters IS NOT NULL AND sale_type = 'ROMANEIO'
          AND created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
          AND NOT (upper(buyer_name) LIKE 'OWN COMPANY%')
        GROUP BY 1, 2
    ), trip_months AS (
        SELECT t.store_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month,
               count(*) AS trips, coalesce(sum(i.items), 0) AS item_sum
        FROM trips t LEFT JOIN items i ON i.trip_id = t.trip_id AND i.store_id = t.store_id
        WHERE t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01'
        GROUP BY 1, 2
    ), keys AS (
        SELECT store_id, month FROM courier UNION SELECT store_id, month FROM fleet
        UNION SELECT store_id, month FROM trip_months
    ), merged AS (
        SELECT k.store_id, k.month,
               CAST(coalesce(c.courier_cost, 0) AS DECIMAL(18,2)) AS courier_cost,
               CAST(coalesce(f.fleet_cost, 0) AS DECIMAL(18,2)) AS fleet_cost,
               CAST(coalesce(tm.trips, 0) AS BIGINT) AS trips,
               CAST(coalesce(tm.item_sum, 0) AS BIGINT) AS item_sum
        FROM keys k
        LEFT JOIN courier c ON c.store_id = k.store_id AND c.month = k.month
        LEFT JOIN fleet f ON f.store_id = k.store_id AND f.month = k.month
        LEFT JOIN trip_months tm ON tm.store_id = k.store_id AND tm.month = k.month
    )
    SELECT store_id, month, courier_cost, fleet_cost, trips, item_sum,
           CAST(courier_cost + fleet_cost AS DECIMAL(18,2)) AS total_cost,
           CAST(CASE WHEN trips = 0 THEN courier_cost + fleet_cost
                ELSE round_even(CAST((courier_cost + fleet_cost) / trips AS DECIMAL(38,10)), 2) END AS DECIMAL(18,2))
               AS cost_per_delivery
    FROM merged
),
fuel AS (
    SELECT r.store_id, CAST(date_trunc('month', r.fueled_at) AS DATE) AS month, CAST(sum(r.total) AS DECIMAL(18,2)) AS cost
    FROM refuels r
    WHERE r.fueled_at >= TIMESTAMP '2023-01-01' AND r.fueled_at < TIMESTAMP '2026-01-01'
      AND r.station_store_id BETWEEN 1 AND 13
      AND r.vehicle_id IN (SELECT vehicle_id FROM vehicles)
    GROUP BY 1, 2
),
orders AS (
    SELECT store_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders FROM sales_orders
    WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01' GROUP BY 1, 2
), keys AS (
    SELECT store_id, month FROM orders UNION SELECT store_id, month FROM mix WHERE mode = 'CASADA'
    UNION SELECT store_id, month FROM sla UNION SELECT store_id, month FROM cpd UNION SELECT store_id, month FROM fuel
)
SELECT k.store_id, k.month, o.orders, m.pct AS casada_pct, s.delivered, s.pct_within_40, c.total_cost, c.cost_per_delivery,
       f.cost AS fuel_cost
FROM keys k LEFT JOIN orders o USING (store_id, month) LEFT JOIN (SELECT * FROM mix WHERE mode = 'CASADA') m USING (store_id, month)
LEFT JOIN sla s USING (store_id, month) LEFT JOIN cpd c USING (store_id, month) LEFT JOIN fuel f USING (store_id, month)
