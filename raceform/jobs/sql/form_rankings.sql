-- with: current_results
WITH form AS (
    SELECT sked_id, driver_id, avg(finish_pos) OVER past AS form_finish,
           (sum(target_top10) OVER past - sum(target_dnf) OVER past) / count(*) OVER past
               AS form_score
    FROM current_results WHERE driver_id IS NOT NULL
    WINDOW past AS (PARTITION BY driver_id ORDER BY day, season_race_num, season, sked_id
                    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)),
lists AS (
    SELECT *, 'finish' AS list_name,
           row_number() OVER (PARTITION BY sked_id ORDER BY form_finish, driver_id) AS place
    FROM form
    UNION ALL
    SELECT *, 'score',
           row_number() OVER (PARTITION BY sked_id ORDER BY form_score DESC NULLS LAST, driver_id)
    FROM form)
SELECT sked_id, list_name, place::INT AS list_pos, driver_id, form_finish, form_score
FROM lists WHERE place <= 20
