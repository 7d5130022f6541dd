SELECT DISTINCT * FROM weather_reports QUALIFY row_id = max(row_id) OVER (PARTITION BY sked_id)
