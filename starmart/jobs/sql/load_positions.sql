SELECT table_name, coalesce(max(snapshot_id), 0) + 1 AS next_snapshot_id,
       coalesce(max(watermark_date) FILTER (status = 'SUCCESS'), DATE '1900-01-01') AS watermark
FROM (FROM load_control UNION ALL BY NAME SELECT 'buyinggroups' AS table_name)
GROUP BY table_name
