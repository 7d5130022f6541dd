WITH RECURSIVE spellings AS (
    SELECT driver_id, regexp_replace(lower(driver), '[\t-\r\x85\pZ]', '', 'g') AS name,
           count(*) AS n_rows
    FROM (SELECT driver_id, driver FROM race_results
          UNION ALL SELECT driver_id, driver FROM race_entries)
    WHERE driver_id IS NOT NULL GROUP BY ALL),
reaches AS (
    SELECT driver_id, driver_id AS other FROM spellings
    UNION
    SELECT r.driver_id, b.driver_id
    FROM reaches r JOIN spellings a ON a.driver_id = r.other
    JOIN spellings b ON a.name = b.name AND a.name <> ''),
members AS (SELECT driver_id, min(other) AS group_id FROM reaches GROUP BY driver_id),
sizes AS (
    SELECT group_id, count(DISTINCT driver_id) AS n_ids, sum(n_rows)::BIGINT AS n_group_rows
    FROM members JOIN spellings USING (driver_id) GROUP BY group_id)
SELECT driver_id, group_id, n_ids, n_group_rows FROM members JOIN sizes USING (group_id)
