-- Store expenses outside the vehicle cost centres, one per (store, date, amount), lowest id kept.
WITH rows AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, expense_date, amount ORDER BY expense_id) AS rn
    FROM expenses
    WHERE expense_date >= DATE '2023-01-01' AND expense_date < DATE '2026-01-01'
      AND cost_center IS NOT NULL AND cost_center NOT IN ('FROTA REPAROS/CONSERTOS', 'FROTA COMBUSTIVEL', 'PEDAGIO')
)
SELECT expense_id, store_id, expense_date, cost_center, description, payee, amount, due_at, paid_at, notes
FROM rows WHERE rn = 1
