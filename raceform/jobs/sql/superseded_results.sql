-- with: current_results
WITH passes AS (
    SELECT row_id, 'primary_key' AS dropped_by,
           max(row_id) OVER (PARTITION BY sked_id, driver_id) AS winner_row_id
    FROM race_results
    UNION ALL
    SELECT row_id, 'fallback_key', max(row_id) OVER (PARTITION BY sked_id, driver, car_number)
    FROM current_results)
SELECT p.row_id, loser.sked_id, loser.driver_id, dropped_by, winner_row_id,
       loser.finish_pos IS DISTINCT FROM winner.finish_pos AS finish_differs
FROM passes p
JOIN race_results loser ON loser.row_id = p.row_id
JOIN race_results winner ON winner.row_id = winner_row_id
WHERE p.row_id <> winner_row_id
