-- Tracked vehicles with a group: store number, device, plate, model, driver and activity.
WITH feed AS (
    SELECT *, CASE WHEN len(tracker.groups) > 0 THEN tracker.groups[1] END AS group_name
    FROM vehicles WHERE tracker IS NOT NULL
)
SELECT vehicle_id, group_name,
       CAST(CASE WHEN regexp_full_match(trim(split_part(group_name, '-', 1)), '[0-9]+')
            THEN CAST(trim(split_part(group_name, '-', 1)) AS BIGINT) ELSE 999 END AS BIGINT) AS store_number,
       tracker.device_id AS device_id, plate, model, year, tracker.last_driver_name AS driver,
       (tracker.device_id IS NOT NULL AND tracker.device_id <> '') AS active
FROM feed WHERE group_name IS NOT NULL
