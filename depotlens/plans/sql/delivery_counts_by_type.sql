-- Stop counts per audience and trip, courier and recipient attributes.
WITH rows AS (
    SELECT s.store_id, t.status AS trip_status, s.kind, t.courier_name, s.party_name, t.departed_at,
           t.created_at AS trip_created_at,
           CASE WHEN s.party_name IS NOT NULL AND NOT (upper(s.party_name) LIKE 'OWN COMPANY%') THEN 'CUSTOMER' ELSE 'ROUTE' END AS aud
    FROM stops s JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    WHERE t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01'
), both_ AS (SELECT 'ALL' AS audience, * FROM rows UNION ALL SELECT aud, * FROM rows)
SELECT audience, store_id, trip_status, kind, courier_name, party_name, departed_at, trip_created_at, count(*) AS stops
FROM both_ GROUP BY ALL
