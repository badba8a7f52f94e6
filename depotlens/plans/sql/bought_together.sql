-- Pairs of products in at least five closed sales orders, default period.
WITH baskets AS (
    SELECT DISTINCT i.order_id, i.store_id, i.product_id
    FROM sales_order_items i JOIN sales_orders o USING (order_id, store_id)
    WHERE o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01' AND o.status = 'FECHADO'
      AND o.operation_id IN (1, 2, 3, 45) AND i.quantity > 0 AND i.product_id IN (SELECT product_id FROM products)
), sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM baskets a JOIN baskets b USING (order_id, store_id) WHERE a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 5
)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       CAST(baskets AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT order_id, store_id FROM baskets)) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
