SELECT DISTINCT run_id, check_id, check_name, epic, feature, story, status, message, start_ms, stop_ms,
       stop_ms - start_ms AS duration_ms
FROM check_results
