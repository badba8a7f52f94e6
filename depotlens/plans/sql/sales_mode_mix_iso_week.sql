-- Share of closed-order lines by sales mode per store and ISO week.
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
    SELECT store_id, CAST(date_trunc('week', created_at) AS DATE) AS week_start, CAST(isoyear(created_at) AS BIGINT) AS iso_year, CAST(weekofyear(created_at) AS BIGINT) AS iso_week,
           CASE WHEN bool_or(mode = 'CASADA') OVER (PARTITION BY store_id, order_id) THEN 'CASADA' ELSE mode END AS mode
    FROM lines
), counts AS (SELECT store_id, week_start, iso_year, iso_week, mode, count(*) AS lines FROM labelled GROUP BY 1, 2, 3, 4, 5),
cells AS (
    SELECT c.*, m.mode FROM (SELECT DISTINCT store_id, week_start, iso_year, iso_week FROM counts) c,
        (VALUES ('PRONTA_ENTREGA'), ('CASADA'), ('FUTURA')) m(mode)
), dense AS (
    SELECT c.*, CAST(coalesce(n.lines, 0) AS BIGINT) AS lines
    FROM cells c LEFT JOIN counts n USING (store_id, week_start, iso_year, iso_week, mode)
)
SELECT store_id, week_start, iso_year, iso_week, mode, lines, CAST(sum(lines) OVER (PARTITION BY store_id, week_start, iso_year, iso_week) AS BIGINT) AS total_lines,
       CAST(round(CAST(100.0 * lines / sum(lines) OVER (PARTITION BY store_id, week_start, iso_year, iso_week) AS DECIMAL(38,10)), 2) AS DOUBLE) AS pct
FROM dense
