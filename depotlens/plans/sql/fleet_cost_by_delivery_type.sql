-- Fleet cost per stop item for all, customer and own-route stops, with a store ranking per kind.
WITH alloc AS (
    SELECT store_id, created_at, unnest(allocations) AS a FROM purchase_invoices
), stores AS (
    SELECT DISTINCT store_id FROM alloc WHERE upper(a['description']) LIKE '%FROTA%'
), cost AS (
    SELECT store_id, sum(a['amount']) AS cost FROM alloc
    WHERE upper(a['description']) LIKE '%FROTA%'
      AND created_at >= TIMESTAMP '2023-01-01' AND created_at < TIMESTAMP '2026-01-01'
    GROUP BY 1
), groups AS (
    SELECT t.created_at, s.store_id, sum(s.item) AS all_items,
           sum(s.item) FILTER (WHERE s.party_name IS NOT NULL AND NOT contains(upper(s.party_name), 'OWN COMPANY')) AS customer_items
    FROM stops s JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    WHERE t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01'
    GROUP BY 1, 2
), items AS (
    SELECT store_id, coalesce(sum(all_items), 0) AS all_i, coalesce(sum(customer_items), 0) AS cust_i,
           coalesce(sum(all_items - customer_items) FILTER (WHERE customer_items IS NOT NULL), 0) AS route_i
    FROM groups GROUP BY 1
), per AS (
    SELECT st.store_id, k.kind, CAST(coalesce(c.cost, 0) AS DECIMAL(18,2)) AS cost,
           CAST(coalesce(CASE k.kind WHEN 'ALL' THEN i.all_i WHEN 'CUSTOMER' THEN i.cust_i ELSE i.route_i END, 0) AS BIGINT) AS items
    FROM stores st CROSS JOIN (VALUES ('ALL'), ('CUSTOMER'), ('ROUTE')) k(kind)
    LEFT JOIN cost c ON c.store_id = st.store_id LEFT JOIN items i ON i.store_id = st.store_id
), ratio AS (
    SELECT *, CASE WHEN items = 0 THEN 0.0 ELSE CAST(cost AS DOUBLE) / items END AS cost_per_item FROM per
)
SELECT store_id, kind, cost, items, cost_per_item,
       CASE WHEN cost_per_item > 0 THEN row_number() OVER (PARTITION BY kind ORDER BY cost_per_item <= 0, cost_per_item, store_id) END AS rank
FROM ratio
