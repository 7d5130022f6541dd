-- Every raw name of each kind, its trimmed form and that form's dimension id.
WITH both_tables AS (
    SELECT driver, team, track FROM race_results
    UNION ALL SELECT driver, team, track FROM race_entries),
names AS (
    SELECT DISTINCT kind, raw,
           regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS name
    FROM both_tables UNPIVOT (raw FOR kind IN (driver, team, track)))
SELECT *,
       CASE WHEN name <> '' THEN printf('%s_%04d', kind,
            dense_rank() OVER (PARTITION BY kind, name = '' ORDER BY name)) END AS dim_id
FROM names
