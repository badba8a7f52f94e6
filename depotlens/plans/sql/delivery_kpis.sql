-- Headline delivery figures per audience.
WITH rows AS (
    SELECT s.store_id, t.courier_name, CAST(t.created_at AS DATE) AS day,
           CASE WHEN s.party_name IS NOT NULL AND NOT (upper(s.party_name) LIKE 'OWN COMPANY%') THEN 'CUSTOMER' ELSE 'ROUTE' END AS aud
    FROM stops s JOIN trips t ON t.trip_id = s.trip_id AND t.store_id = s.store_id
    WHERE t.created_at >= TIMESTAMP '2023-01-01' AND t.created_at < TIMESTAMP '2026-01-01'
), r AS (SELECT 'ALL' AS audience, * FROM rows UNION ALL SELECT aud, * FROM rows),
daily AS (SELECT audience, day, count(*) AS n FROM r GROUP BY 1, 2),
stores AS (SELECT audience, store_id, count(*) AS n FROM r GROUP BY 1, 2),
couriers AS (SELECT audience, courier_name, count(*) AS n FROM r WHERE courier_name IS NOT NULL GROUP BY 1, 2),
a AS (SELECT * FROM (VALUES ('ALL'), ('CUSTOMER'), ('ROUTE')) v(audience))
SELECT a.audience,
       (SELECT CAST(sum(n) AS BIGINT) FROM daily d WHERE d.audience = a.audience) AS total_stops,
       (SELECT CAST(median(n) AS DOUBLE) FROM daily d WHERE d.audience = a.audience) AS median_daily_stops,
       (SELECT store_id FROM stores s WHERE s.audience = a.audience ORDER BY n DESC, store_id LIMIT 1) AS busiest_store,
       (SELECT store_id FROM stores s WHERE s.audience = a.audience ORDER BY n ASC, store_id LIMIT 1) AS quietest_store,
       (SELECT courier_name FROM couriers c WHERE c.audience = a.audience ORDER BY n DESC, courier_name COLLATE C LIMIT 1) AS busiest_courier,
       (SELECT courier_name FROM couriers c WHERE c.audience = a.audience ORDER BY n ASC, courier_name COLLATE C LIMIT 1) AS quietest_courier
FROM a
