-- Distinct invalid pings with the first rule they break.
WITH t AS (
    SELECT DISTINCT *,
           CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_fix'
                WHEN NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180) THEN 'out_of_range'
                WHEN latitude = 0 AND longitude = 0 THEN 'zero_fix'
                WHEN ignition_on IS NULL THEN 'no_ignition' END AS reason
    FROM tracker_pings
)
SELECT * FROM t WHERE reason IS NOT NULL
