-- with: names_with_ids
SELECT row_id, sked_id, d.dim_id AS driver_dim_id, m.dim_id AS team_dim_id, t.dim_id AS track_dim_id
FROM race_results
LEFT JOIN names_with_ids d ON d.kind = 'driver' AND d.raw = driver
LEFT JOIN names_with_ids m ON m.kind = 'team' AND m.raw = team
LEFT JOIN names_with_ids t ON t.kind = 'track' AND t.raw = track
