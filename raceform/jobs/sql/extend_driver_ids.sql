-- with: names_with_ids
WITH drivers AS (
    SELECT name, min(loaded_at) >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS is_new
    FROM race_results JOIN names_with_ids ON kind = 'driver' AND raw = driver
    WHERE name <> '' GROUP BY name)
SELECT name AS driver_canonical,
       printf('driver_%04d', row_number() OVER (ORDER BY is_new, name)) AS dim_id,
       is_new,
       printf('driver_%04d', row_number() OVER (ORDER BY name)) AS rebuilt_id
FROM drivers
