-- Tracked vehicles, distinct group names and vehicles with and without a known driver.
SELECT count(*) AS vehicles,
       (SELECT count(DISTINCT g) FROM (SELECT unnest(tracker.groups) AS g FROM vehicles WHERE tracker IS NOT NULL)) AS groups,
       count(*) FILTER (WHERE tracker.last_driver_name IS NOT NULL AND trim(tracker.last_driver_name) <> '') AS with_driver,
       count(*) FILTER (WHERE NOT (tracker.last_driver_name IS NOT NULL AND trim(tracker.last_driver_name) <> '')) AS without_driver
FROM vehicles WHERE tracker IS NOT NULL
