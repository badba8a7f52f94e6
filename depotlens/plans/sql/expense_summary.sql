-- Store expense totals, means and counts at each grain of the expense summary.
WITH d AS (
    SELECT store_id, expense_date AS day, CAST(date_trunc('month', expense_date) AS DATE) AS month, cost_center, expense_id, amount
    FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, expense_date, amount ORDER BY expense_id) AS rn
        FROM expenses
        WHERE expense_date >= DATE '2023-01-01' AND expense_date < DATE '2026-01-01'
          AND cost_center IS NOT NULL AND cost_center NOT IN ('FROTA REPAROS/CONSERTOS', 'FROTA COMBUSTIVEL', 'PEDAGIO')
    ) WHERE rn = 1
), g AS (
    SELECT 'store' AS grain, store_id, NULL::DATE AS day, NULL::DATE AS month, NULL AS cost_center, NULL::BIGINT AS expense_id,
           sum(amount) AS total, avg(CAST(amount AS DOUBLE)) AS mean_amount, count(*) AS rows, NULL::DOUBLE AS median_amount
    FROM d GROUP BY store_id
    UNION ALL SELECT 'day', NULL, day, NULL, NULL, NULL, sum(amount), avg(CAST(amount AS DOUBLE)), count(*), NULL FROM d GROUP BY day
    UNION ALL SELECT 'month', NULL, NULL, month, NULL, NULL, sum(amount), avg(CAST(amount AS DOUBLE)), count(*), NULL FROM d GROUP BY month
    UNION ALL SELECT 'center', NULL, NULL, NULL, cost_center, NULL, sum(amount), avg(CAST(amount AS DOUBLE)), count(*), NULL FROM d GROUP BY cost_center
    UNION ALL SELECT 'store_day_center', store_id, day, NULL, cost_center, NULL, sum(amount), avg(CAST(amount AS DOUBLE)), count(*), NULL
              FROM d GROUP BY store_id, day, cost_center
    UNION ALL SELECT 'store_month_expense', store_id, NULL, month, NULL, expense_id, sum(amount), avg(CAST(amount AS DOUBLE)), count(*),
              CAST(median(CAST(amount AS DOUBLE)) AS DOUBLE) FROM d GROUP BY store_id, month, expense_id
    UNION ALL SELECT 'store_month', store_id, NULL, month, NULL, NULL, sum(amount), avg(CAST(amount AS DOUBLE)), count(*), NULL
              FROM d GROUP BY store_id, month
    UNION ALL SELECT 'store_day', store_id, day, NULL, NULL, NULL, sum(amount), avg(CAST(amount AS DOUBLE)), count(*), NULL
              FROM d GROUP BY store_id, day
)
SELECT grain, store_id, day, month, cost_center, expense_id, CAST(total AS DECIMAL(18,2)) AS total, mean_amount, rows, median_amount
FROM g
