-- Per tracker group: devices, active devices, vehicles and the three smallest plates.
WITH inv AS (
    SELECT CASE WHEN len(tracker.groups) > 0 THEN tracker.groups[1] END AS group_name, tracker.device_id AS device_id, plate
    FROM vehicles WHERE tracker IS NOT NULL
), g AS (
    SELECT group_name,
           CAST(CASE WHEN regexp_full_match(trim(split_part(group_name, '-', 1)), '[0-9]+')
                THEN CAST(trim(split_part(group_name, '-', 1)) AS BIGINT) ELSE 999 END AS BIGINT) AS store_number,
           count(device_id) AS devices, count(*) FILTER (WHERE device_id IS NOT NULL AND device_id <> '') AS active,
           count(*) AS vehicles, count(plate) AS plates,
           array_to_string(list_slice(list_sort(list(plate) FILTER (WHERE plate IS NOT NULL)), 1, 3), ', ') AS sample
    FROM inv WHERE group_name IS NOT NULL GROUP BY 1
)
SELECT group_name, store_number, devices, active, vehicles,
       CASE WHEN plates > 3 THEN sample || '...' ELSE sample END AS sample_plates
FROM g
