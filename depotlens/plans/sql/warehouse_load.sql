-- Rows per table and outcome of the reference checks.
WITH judged AS (
    SELECT 'sales_orders' AS table_name, 'LOADED' AS outcome FROM sales_orders
    UNION ALL
    SELECT 'sales_order_items', CASE
        WHEN NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = i.order_id AND o.store_id = i.store_id) THEN 'NO_ORDER'
        WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) THEN 'NO_PRODUCT' ELSE 'LOADED' END
    FROM sales_order_items i
    UNION ALL
    SELECT 'purchase_order_lines', CASE
        WHEN order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = l.order_id AND o.store_id = l.order_store_id) THEN 'NO_ORDER'
        WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) THEN 'NO_PRODUCT' ELSE 'LOADED' END
    FROM purchase_order_lines l
    UNION ALL
    SELECT 'trips', CASE WHEN vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles) THEN 'NO_VEHICLE' ELSE 'LOADED' END FROM trips
    UNION ALL
    SELECT 'stops', CASE
        WHEN NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = s.trip_id AND t.store_id = s.store_id) THEN 'NO_TRIP'
        WHEN sale_type = 'ROMANEIO' AND order_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = s.order_id AND o.store_id = s.order_store_id) THEN 'NO_ORDER' ELSE 'LOADED' END
    FROM stops s
    UNION ALL
    SELECT 'refuels', CASE WHEN n > 1 THEN 'COPY'
        WHEN vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles) THEN 'NO_VEHICLE' ELSE 'LOADED' END
    FROM (SELECT *, row_number() OVER (PARTITION BY refuel_id) AS n FROM refuels)
)
SELECT table_name, outcome, count(*) AS rows FROM judged GROUP BY ALL
