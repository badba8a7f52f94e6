-- Products bought in for single orders in three months or more.
WITH orders AS (
    SELECT * FROM sales_orders
    WHERE created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01' AND status = 'FECHADO'
), tied AS (
    SELECT o.store_id, l.product_id, count(DISTINCT o.order_id) AS tied_orders,
           count(DISTINCT date_trunc('month', o.created_at)) AS tied_months, sum(l.quantity)::DECIMAL(18, 2) AS tied_quantity
    FROM orders o JOIN purchase_order_lines l ON l.order_id = o.order_id AND l.order_store_id = o.store_id
    GROUP BY ALL HAVING tied_months >= 3
), shelf AS (
    SELECT o.store_id, i.product_id, count(DISTINCT o.order_id) AS shelf_orders
    FROM orders o JOIN sales_order_items i ON i.order_id = o.order_id AND i.store_id = o.store_id
    WHERE o.operation_id IN (1, 2, 3)
      AND NOT EXISTS (SELECT 1 FROM purchase_order_lines l WHERE l.order_id = o.order_id AND l.order_store_id = o.store_id)
    GROUP BY ALL
)
SELECT t.store_id, t.product_id, t.tied_orders, t.tied_months, t.tied_quantity, coalesce(s.shelf_orders, 0) AS shelf_orders, p.available
FROM tied t JOIN products p ON p.product_id = t.product_id
LEFT JOIN shelf s ON s.store_id = t.store_id AND s.product_id = t.product_id
