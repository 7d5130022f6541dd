SELECT *, 'result' AS origin FROM race_results
UNION ALL BY NAME SELECT *, 'entry' AS origin FROM race_entries
