-- Products classed by revenue and by variation of monthly demand, default period of 36 months.
WITH lines AS (
    SELECT i.product_id, date_trunc('month', o.created_at) AS month, i.quantity, i.quantity * coalesce(i.unit_price, 0) AS value
    FROM sales_order_items i JOIN sales_orders o USING (order_id, store_id)
    WHERE o.created_at >= TIMESTAMP '2023-01-01' AND o.created_at < TIMESTAMP '2026-01-01' AND o.status = 'FECHADO'
      AND o.operation_id IN (1, 2, 3, 45)
), grid AS (
    SELECT product_id, unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS month FROM products
), monthly AS (
    SELECT g.product_id, g.month, coalesce(sum(l.quantity), 0) AS sold, coalesce(sum(l.value), 0) AS value
    FROM grid g LEFT JOIN lines l ON l.product_id = g.product_id AND l.month = g.month GROUP BY ALL
), sales AS (
    SELECT product_id, CAST(sum(value) AS DECIMAL(38,4)) AS revenue,
           CASE WHEN avg(sold) > 0 THEN stddev_pop(sold) / avg(sold) END AS variation
    FROM monthly GROUP BY 1
), ranked AS (
    SELECT product_id, coalesce(sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
           sum(revenue) OVER () AS total
    FROM sales WHERE revenue > 0
)
SELECT p.product_id, s.revenue,
       CASE WHEN r.before < 0.80 * r.total THEN 'A' WHEN r.before < 0.95 * r.total THEN 'B' ELSE 'C' END AS abc,
       s.variation, CASE WHEN s.variation <= 0.5 THEN 'X' WHEN s.variation <= 1 THEN 'Y' ELSE 'Z' END AS xyz,
       coalesce(nullif(trim(p.abc_class, ' '), ''), 'SEM_CURVA') AS keyed_class
FROM products p JOIN sales s USING (product_id) LEFT JOIN ranked r USING (product_id)
