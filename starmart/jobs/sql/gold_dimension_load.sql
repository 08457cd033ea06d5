SELECT g.dimension, run_at, count(*) FILTER (date_from = run_at AND version = 1) AS inserted,
       count(*) FILTER (date_from = run_at AND version > 1) AS updated, count(id) AS open_rows
FROM (FROM dimension_names, runs) g
LEFT JOIN versions v
    ON v.dimension = g.dimension AND date_from <= run_at AND run_at < coalesce(date_to, 'infinity')
GROUP BY ALL
