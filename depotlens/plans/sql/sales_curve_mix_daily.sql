-- Share of stock and tied lines by product sales class per store, mode and day.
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
)
, labelled AS (
    SELECT store_id, order_id, created_at, product_id,
           CASE WHEN bool_or(mode = 'CASADA') OVER (PARTITION BY store_id, order_id) THEN 'CASADA' ELSE mode END AS mode
    FROM lines
), rows AS (
    SELECT l.store_id, l.mode, CAST(l.created_at AS DATE) AS day,
           CASE WHEN trim(p.abc_class) IS NULL OR trim(p.abc_class) = '' THEN 'SEM_CURVA' ELSE trim(p.abc_class) END AS class
    FROM labelled l JOIN products p ON p.product_id = l.product_id
    WHERE l.mode IN ('PRONTA_ENTREGA', 'CASADA')
), counts AS (SELECT store_id, mode, day, class, count(*) AS lines FROM rows GROUP BY 1, 2, 3, 4)
SELECT store_id, mode, day, class, lines,
       CAST(round(CAST(100.0 * lines / sum(lines) OVER (PARTITION BY store_id, mode, day) AS DECIMAL(38,10)), 2) AS DOUBLE) AS pct
FROM counts
