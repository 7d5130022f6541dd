SELECT printf('track_%04d', row_number() OVER (ORDER BY min(row_id))) AS track_id,
       track AS track_canonical, min(row_id) AS first_row_id
FROM race_results GROUP BY track
