-- Fuel money and kilometres per store and month, all refuellings.
SELECT store_id, CAST(date_trunc('month', fueled_at) AS DATE) AS month, CAST(sum(total) AS DECIMAL(18,2)) AS value,
       CAST(coalesce(sum(km), 0) AS BIGINT) AS km
FROM refuels WHERE fueled_at >= TIMESTAMP '2023-01-01' AND fueled_at < TIMESTAMP '2026-01-01'
GROUP BY 1, 2
