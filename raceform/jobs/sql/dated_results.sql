-- Every stored result, with its real date as day and its targets.
SELECT *,
       CASE WHEN regexp_full_match(race_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(race_date AS DATE) END AS day,
       finish_pos AS target_finish,
       coalesce(finish_pos <= 10, false)::INT AS target_top10,
       coalesce(finish_pos <= 5, false)::INT AS target_top5,
       coalesce(finish_pos = 1, false)::INT AS target_win,
       coalesce(regexp_matches(lower(status), 'dnf|accident|engine'), false)::INT AS target_dnf
FROM race_results
