SELECT * FROM race_facts QUALIFY row_id = max(row_id) OVER (PARTITION BY sked_id)
