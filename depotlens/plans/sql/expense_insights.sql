-- One-row expense headline over the deduplicated store expenses.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, expense_date, amount ORDER BY expense_id) AS rn
        FROM expenses
        WHERE expense_date >= DATE '2023-01-01' AND expense_date < DATE '2026-01-01'
          AND cost_center IS NOT NULL AND cost_center NOT IN ('FROTA REPAROS/CONSERTOS', 'FROTA COMBUSTIVEL', 'PEDAGIO')
    ) WHERE rn = 1
), sm AS (SELECT store_id, date_trunc('month', expense_date) AS m, sum(amount) AS t FROM d GROUP BY 1, 2),
st AS (SELECT store_id, sum(amount) AS t FROM d GROUP BY 1),
dy AS (SELECT expense_date, sum(amount) AS t FROM d GROUP BY 1),
cc AS (SELECT cost_center, sum(amount) AS t FROM d GROUP BY 1)
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total, avg(CAST(amount AS DOUBLE)) AS mean_amount, count(*) AS rows,
       count(DISTINCT store_id) AS stores,
       (SELECT CAST(median(CAST(t AS DOUBLE)) AS DOUBLE) FROM sm) AS median_store_month,
       (SELECT CAST(median(CAST(t AS DOUBLE)) AS DOUBLE) FROM st) AS median_store,
       (SELECT store_id FROM st ORDER BY t DESC, store_id LIMIT 1) AS top_store,
       (SELECT expense_date FROM dy ORDER BY t DESC, expense_date LIMIT 1) AS top_day,
       (SELECT cost_center FROM cc ORDER BY t DESC, cost_center LIMIT 1) AS top_center
FROM d
