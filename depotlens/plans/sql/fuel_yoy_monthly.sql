-- Per store and measure: three-year month grid of fuel money or litres with year rows and change.
WITH r AS (
    SELECT DISTINCT * FROM refuels
    WHERE fueled_at >= TIMESTAMP '2023-01-01' AND fueled_at < TIMESTAMP '2026-01-01'
      AND vehicle_id IN (SELECT vehicle_id FROM vehicles)
), m AS (
    SELECT store_id, 'value' AS measure, year(fueled_at) AS year, month(fueled_at) AS month, total AS amount FROM r
    UNION ALL
    SELECT store_id, 'litres', year(fueled_at), month(fueled_at), coalesce(litres_1, 0) + coalesce(litres_2, 0) FROM r
), sums AS (SELECT store_id, measure, year, month, sum(amount) AS amount FROM m GROUP BY 1, 2, 3, 4),
store_months AS (SELECT DISTINCT store_id, month FROM m),
grid AS (
    SELECT sm.store_id, ms.measure, CAST(y.y AS BIGINT) AS year, CAST(sm.month AS BIGINT) AS month,
           CAST(coalesce(s.amount, 0) AS DECIMAL(18,2)) AS amount
    FROM store_months sm CROSS JOIN (VALUES ('value'), ('litres')) ms(measure) CROSS JOIN range(2023, 2026) y(y)
    LEFT JOIN sums s ON s.store_id = sm.store_id AND s.measure = ms.measure AND s.year = y.y AND s.month = sm.month
), cells AS (
    SELECT * FROM grid
    UNION ALL
    SELECT store_id, measure, year, 0, CAST(sum(amount) AS DECIMAL(18,2)) FROM grid GROUP BY 1, 2, 3
), prev AS (
    SELECT *, CASE WHEN year = 2023 THEN NULL ELSE lag(amount) OVER (PARTITION BY store_id, measure, month ORDER BY year) END AS p
    FROM cells
)
SELECT store_id, measure, year, month, amount,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE CAST(round(CAST(100.0 * (amount - p) / p AS DECIMAL(38,10)), 2) AS DOUBLE) END AS change_pct
FROM prev
