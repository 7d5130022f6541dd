WITH timed AS (
    SELECT sked_id, driver_id, count(DISTINCT run_id) AS n_runs, max(qual_speed) AS qual_speed
    FROM speed_runs WHERE driver_id IS NOT NULL GROUP BY sked_id, driver_id)
SELECT *,
       row_number() OVER (PARTITION BY sked_id ORDER BY qual_speed DESC NULLS LAST, driver_id)
           ::INT AS start_pos,
       max(qual_speed) OVER (PARTITION BY sked_id) AS pole_speed
FROM timed
