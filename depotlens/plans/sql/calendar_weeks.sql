-- Calendar of the sales orders' span with every week and weekday numbering.
WITH days AS (
    SELECT CAST(unnest(generate_series(CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS d
    FROM sales_orders
)
SELECT d AS date, year(d) AS year, month(d) AS month, day(d) AS day, dayofweek(d) + 1 AS weekday_sun1,
       isodow(d) - 1 AS weekday_mon0, (day(d) - 1) // 7 + 1 AS week_of_month,
       CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start, isoyear(d) AS iso_year, weekofyear(d) AS iso_week,
       CASE WHEN isoyear(d) < year(d) THEN 0 WHEN isoyear(d) > year(d) THEN 53 ELSE weekofyear(d) END AS week_of_year,
       (day(d) + isodow(CAST(date_trunc('month', d) AS DATE)) - 1 - 1) // 7 + 1 AS calendar_week
FROM days
