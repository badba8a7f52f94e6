-- Open payables at the start of 2026 by days overdue.
SELECT store_id,
       CASE WHEN days <= 0 THEN 'NOT_DUE' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE 'OVER_90' END AS bucket,
       count(*) AS payables, CAST(sum(amount) AS DECIMAL(18,2)) AS amount, CAST(min(due_at) AS DATE) AS oldest_due
FROM (SELECT *, date_diff('day', CAST(due_at AS DATE), DATE '2026-01-01') AS days FROM expenses
      WHERE expense_date < DATE '2026-01-01' AND (paid_at IS NULL OR paid_at >= TIMESTAMP '2026-01-01'))
GROUP BY ALL
