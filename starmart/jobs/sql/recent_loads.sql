SELECT (row_number() OVER (ORDER BY loaded_at DESC, table_name))::INT AS position,
       * EXCLUDE watermark_date
FROM load_control ORDER BY position LIMIT 50
