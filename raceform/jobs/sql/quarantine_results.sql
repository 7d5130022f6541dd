-- with: dated_results
WITH checked AS (
    SELECT row_id, sked_id, driver_id, race_date,
           [CASE WHEN day IS NULL THEN 'bad_date' END,
            CASE WHEN row_id < max(row_id) OVER (PARTITION BY sked_id, driver_id)
                 THEN 'duplicate_key' END,
            CASE WHEN coalesce(driver_id, '') = '' THEN 'no_driver_id' END,
            CASE WHEN '' IN (coalesce(race_name, ''), coalesce(race_name_raw, ''))
                 THEN 'no_race_name' END] AS reasons
    FROM dated_results)
SELECT * REPLACE ([reason FOR reason IN reasons IF reason IS NOT NULL] AS reasons)
FROM checked WHERE list_count(reasons) > 0
