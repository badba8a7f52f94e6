-- Trips on the road at once per store, weekday and hour. The peak of an hour is reached at its start or at a departure.
WITH out AS (
    SELECT store_id, greatest(departed_at, TIMESTAMP '2023-01-01') AS a, least(returned_at, TIMESTAMP '2026-01-01') AS b
    FROM trips
    WHERE departed_at < returned_at AND returned_at > TIMESTAMP '2023-01-01' AND departed_at < TIMESTAMP '2026-01-01'
), parts AS (
    SELECT store_id, h AS hour, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM out)
), moments AS (
    SELECT x.store_id, x.hour, x.a, count(*) AS n
    FROM (SELECT DISTINCT store_id, hour, a FROM parts) x
    JOIN parts y ON y.store_id = x.store_id AND y.hour = x.hour AND y.a <= x.a AND y.b > x.a
    GROUP BY ALL
), peaks AS (
    SELECT store_id, isodow(hour) AS weekday, hour(hour) AS hour, max(n) AS peak FROM moments GROUP BY ALL
), busy AS (
    SELECT store_id, isodow(hour) AS weekday, hour(hour) AS hour, sum(epoch_us(b) - epoch_us(a)) / 1e6 AS seconds FROM parts GROUP BY ALL
), days AS (
    SELECT isodow(d) AS weekday, count(*) AS days
    FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS d) GROUP BY ALL
)
SELECT s.store_id, d.weekday, h.hour, coalesce(p.peak, 0) AS peak, coalesce(b.seconds / (3600 * d.days), 0) AS mean_trips,
       (SELECT count(DISTINCT vehicle_id) FROM vehicles v WHERE list_contains(v.store_ids, s.store_id)) AS vehicles
FROM (SELECT DISTINCT store_id FROM out) s CROSS JOIN days d CROSS JOIN (SELECT unnest(range(24)) AS hour) h
LEFT JOIN peaks p ON p.store_id = s.store_id AND p.weekday = d.weekday AND p.hour = h.hour
LEFT JOIN busy b ON b.store_id = s.store_id AND b.weekday = d.weekday AND b.hour = h.hour
