-- Deliveries, sales and share of delivery cost per customer, default period; the cost per delivery is stated by its own report.
WITH alloc AS (
    SELECT invoice_id, store_id AS invoice_store_id, created_at, unnest(allocations) AS a FROM purchase_invoices
    WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
), costs AS (
    SELECT store_id, date_trunc('month', paid_at) AS month, amount FROM expenses
    WHERE cost_center_id = 14 AND upper(payee) = 'OWN COMPANY (COURIERS)' AND paid_at >= TIMESTAMP '2023-01-01' AND paid_at < TIMESTAMP '2026-01-01'
    UNION ALL
    SELECT store_id, month, amount FROM (
        SELECT DISTINCT v.store_id, invoice_id, invoice_store_id, a['asset_id'] AS asset, a['description'] AS what, date_trunc('month', created_at) AS month, a['amount'] AS amount
        FROM alloc JOIN (SELECT vehicle_id, unnest(store_ids) AS store_id FROM vehicles) v ON v.vehicle_id = a['vehicle_id']
        WHERE upper(a['description']) LIKE '%FROTA%')
), made AS (
    SELECT *, date_trunc('month', created_at) AS month FROM trips WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
), unit AS (
    SELECT m.store_id, m.month, round_even(CAST(coalesce(any_value(c.cost), 0) / count(*) AS DECIMAL(38,10)), 2) AS cost
    FROM made m LEFT JOIN (SELECT store_id, month, sum(amount) AS cost FROM costs GROUP BY ALL) c USING (store_id, month) GROUP BY ALL
), visits AS (
    SELECT s.*, u.cost / count(*) OVER (PARTITION BY s.trip_id, s.store_id) AS cost
    FROM stops s JOIN made m USING (trip_id, store_id) JOIN unit u ON u.store_id = m.store_id AND u.month = m.month
), chosen AS (
    SELECT * FROM visits WHERE party_id IS NOT NULL AND party_name IS NOT NULL AND upper(party_name) NOT LIKE 'OWN COMPANY%'
), orders AS (
    SELECT DISTINCT party_id, order_id, order_store_id FROM chosen
    WHERE sale_type = 'ROMANEIO' AND status = 'ENTREGUE' AND order_id IS NOT NULL AND order_store_id IS NOT NULL
), sales AS (
    SELECT o.party_id, round(sum(i.quantity * i.unit_price), 2) AS sales
    FROM orders o JOIN sales_order_items i ON i.order_id = o.order_id AND i.store_id = o.order_store_id GROUP BY 1
), counts AS (SELECT party_id, count(*) AS orders FROM orders GROUP BY 1)
SELECT party_id, min(party_name) AS party_name, count(*) AS visits, coalesce(any_value(c.orders), 0) AS orders,
       CAST(coalesce(any_value(s.sales), 0) AS DECIMAL(18,2)) AS sales, CAST(sum(cost) AS DOUBLE) AS delivery_cost,
       CASE WHEN any_value(s.sales) > 0 THEN 100 * sum(cost) / any_value(s.sales) END AS cost_pct
FROM chosen LEFT JOIN counts c USING (party_id) LEFT JOIN sales s USING (party_id) GROUP BY party_id
