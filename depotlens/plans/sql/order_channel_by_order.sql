-- Transfer and tied rows per transfer or purchase-tied sales order.
WITH pos AS (
    SELECT DISTINCT order_id, order_store_id, purchase_order_id, store_id FROM purchase_order_lines WHERE order_id IS NOT NULL
), rows AS (
    SELECT o.store_id, o.order_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month, o.operation_kind,
           p.order_id IS NOT NULL AS tied
    FROM sales_orders o LEFT JOIN pos p ON p.order_id = o.order_id AND p.order_store_id = o.store_id
    WHERE o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01'
)
SELECT store_id, order_id, month, count(*) FILTER (WHERE operation_kind = 'TRANSFER') AS transfer_rows,
       count(*) FILTER (WHERE tied) AS tied_rows
FROM rows GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE operation_kind = 'TRANSFER') > 0 OR count(*) FILTER (WHERE tied) > 0
