SELECT table_name, strategy, status, count(*) AS n, max(loaded_at) AS last_load,
       bool_or(status = 'ERROR') OVER () AS check_failed
FROM load_control GROUP BY table_name, strategy, status
