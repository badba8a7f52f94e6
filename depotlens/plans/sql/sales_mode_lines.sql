-- Lines of closed orders labelled by sales mode, tied orders propagated to all their rows.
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
SELECT store_id, order_id, created_at, product_id, quantity, unit_price,
       CASE WHEN bool_or(mode = 'CASADA') OVER (PARTITION BY store_id, order_id) THEN 'CASADA' ELSE mode END AS mode
FROM lines
