-- Chain-wide fuel on a 2023-2025 month grid with year-to-date rows and change on the year before.
WITH monthly AS (
    SELECT year(fueled_at) AS year, month(fueled_at) AS month, sum(total) AS value, sum(km) AS km
    FROM refuels WHERE fueled_at >= TIMESTAMP '2023-01-01' AND fueled_at < TIMESTAMP '2026-01-01'
    GROUP BY 1, 2
), grid AS (
    SELECT CAST(y.y AS BIGINT) AS year, CAST(m.m AS BIGINT) AS month,
           CAST(coalesce(x.value, 0) AS DECIMAL(18,2)) AS value, CAST(coalesce(x.km, 0) AS BIGINT) AS km
    FROM range(2023, 2026) y(y) CROSS JOIN range(1, 13) m(m)
    LEFT JOIN monthly x ON x.year = y.y AND x.month = m.m
), rows AS (
    SELECT * FROM grid
    UNION ALL
    SELECT year, 0, CAST(sum(value) AS DECIMAL(18,2)), CAST(sum(km) AS BIGINT) FROM grid
    WHERE year < 2025 OR month <= 12 GROUP BY year
), prev AS (
    SELECT *, lag(value) OVER (PARTITION BY month ORDER BY year) AS p FROM rows
)
SELECT year, month, value, km,
       CASE WHEN year = 2023 OR p IS NULL OR p <= 0 THEN 0.0
            ELSE CAST(round(CAST(100.0 * (value - p) / p AS DECIMAL(38,10)), 2) AS DOUBLE) END AS change_pct
FROM prev
