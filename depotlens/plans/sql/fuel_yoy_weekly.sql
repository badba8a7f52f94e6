-- Per store and measure: December fuel by seven-day block over three years, with change.
WITH r AS (
    SELECT DISTINCT * FROM refuels
    WHERE fueled_at >= TIMESTAMP '2023-01-01' AND fueled_at < TIMESTAMP '2026-01-01'
      AND vehicle_id IN (SELECT vehicle_id FROM vehicles) AND month(fueled_at) = 12
), m AS (
    SELECT store_id, 'value' AS measure, year(fueled_at) AS year, (day(fueled_at) - 1) // 7 + 1 AS week, total AS amount FROM r
    UNION ALL
    SELECT store_id, 'litres', year(fueled_at), (day(fueled_at) - 1) // 7 + 1, coalesce(litres_1, 0) + coalesce(litres_2, 0) FROM r
), sums AS (SELECT store_id, measure, year, week, sum(amount) AS amount FROM m GROUP BY 1, 2, 3, 4),
grid AS (
    SELECT s.store_id, ms.measure, CAST(y.y AS BIGINT) AS year, CAST(w.w AS BIGINT) AS week,
           CAST(coalesce(x.amount, 0) AS DECIMAL(18,2)) AS amount
    FROM (SELECT DISTINCT store_id FROM r) s CROSS JOIN (VALUES ('value'), ('litres')) ms(measure)
    CROSS JOIN range(2023, 2026) y(y) CROSS JOIN range(1, 6) w(w)
    LEFT JOIN sums x ON x.store_id = s.store_id AND x.measure = ms.measure AND x.year = y.y AND x.week = w.w
), cells AS (
    SELECT * FROM grid
    UNION ALL
    SELECT store_id, measure, year, 0, CAST(sum(amount) AS DECIMAL(18,2)) FROM grid GROUP BY 1, 2, 3
), prev AS (
    SELECT *, CASE WHEN year = 2023 THEN NULL ELSE lag(amount) OVER (PARTITION BY store_id, measure, week ORDER BY year) END AS p
    FROM cells
)
SELECT store_id, measure, year, week, amount,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE CAST(round(CAST(100.0 * (amount - p) / p AS DECIMAL(38,10)), 2) AS DOUBLE) END AS change_pct
FROM prev
