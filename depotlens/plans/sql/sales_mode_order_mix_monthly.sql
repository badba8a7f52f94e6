-- Share of closed orders by sales mode per store and month, counting order-level rows.
WITH q AS (
    SELECT order_id, store_id, created_at, operation_id FROM sales_orders
    WHERE status = 'FECHADO' AND created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
), rows AS (
    SELECT DISTINCT q.store_id, q.order_id, q.created_at,
           CASE WHEN q.operation_id = 45 THEN 'FUTURA' ELSE 'PRONTA_ENTREGA' END AS mode
    FROM sales_order_items i JOIN q ON q.order_id = i.order_id AND q.store_id = i.store_id
    WHERE q.operation_id IN (1, 2, 3, 45) AND i.product_id IN (SELECT product_id FROM products)
    UNION
    SELECT DISTINCT q.store_id, q.order_id, q.created_at, 'CASADA'
    FROM purchase_order_lines p JOIN q ON q.order_id = p.order_id AND q.store_id = p.order_store_id
    WHERE p.product_id IN (SELECT product_id FROM products)
), labelled AS (
    SELECT store_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
           CASE WHEN bool_or(mode = 'CASADA') OVER (PARTITION BY store_id, order_id) THEN 'CASADA' ELSE mode END AS mode
    FROM rows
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
