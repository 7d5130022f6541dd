-- with: current_results
WITH e AS (
    SELECT * FROM race_entries WHERE driver_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sked_id, driver_id)),
r AS (SELECT * FROM current_results WHERE driver_id IS NOT NULL)
SELECT sked_id, driver_id,
       CASE WHEN r.row_id IS NULL THEN 'did_not_race'
            WHEN e.row_id IS NULL THEN 'not_entered' ELSE 'raced' END AS outcome,
       CASE WHEN outcome = 'raced' THEN e.team IS DISTINCT FROM r.team END AS team_changed,
       CASE WHEN outcome = 'raced' THEN e.car_number IS DISTINCT FROM r.car_number END
           AS car_changed,
       finish_pos, outcome = 'raced' AND finish_pos IS NOT NULL AS finish_at_risk
FROM e FULL JOIN r USING (sked_id, driver_id)
WHERE sked_id IN (SELECT sked_id FROM e INTERSECT SELECT sked_id FROM r)
