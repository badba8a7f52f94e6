-- Stops per store and month of customers with a workshop in their name, default period.
SELECT s.store_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(any_value(t.created_at))] AS month_name,
       count(*) AS stops
FROM stops s JOIN trips t USING (trip_id, store_id)
WHERE t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01' AND lower(s.party_name) LIKE '%mecanica%'
GROUP BY 1, 2
