SELECT sked_id,
       CASE WHEN regexp_full_match(race_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(race_date AS DATE) END AS true_date
FROM race_calendar
