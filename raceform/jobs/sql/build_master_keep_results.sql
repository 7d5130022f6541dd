-- with: results_and_entries current_qualifying
WITH by_id AS (
    SELECT * FROM results_and_entries
    QUALIFY row_number() OVER (PARTITION BY sked_id, driver_id
                               ORDER BY origin = 'result' DESC, row_id DESC) = 1),
cars AS (
    SELECT * FROM by_id
    QUALIFY row_number() OVER (PARTITION BY sked_id, driver, car_number
                               ORDER BY origin = 'result' DESC, row_id DESC) = 1)
SELECT c.sked_id, c.driver_id, origin, driver, team, make, car_number, finish_pos, status,
       coalesce(q.start_pos, c.start_pos) AS start_pos, qual_speed, pole_speed, qual_round
FROM cars c
LEFT JOIN current_qualifying q
       ON q.sked_id = c.sked_id AND q.driver_id IS NOT DISTINCT FROM c.driver_id
