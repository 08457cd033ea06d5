WITH records AS (
    SELECT 'people' AS table_name, personid::VARCHAR AS id, extracted_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE extracted_at))) AS content FROM people
    UNION ALL SELECT 'customers', customerid, extracted_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE extracted_at))) FROM customers
    UNION ALL SELECT 'cities', cityid, extracted_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE extracted_at))) FROM cities
    UNION ALL SELECT 'stateprovinces', stateprovinceid, extracted_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE extracted_at))) FROM stateprovinces
    UNION ALL SELECT 'countries', countryid, extracted_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE extracted_at))) FROM countries
    UNION ALL SELECT 'stockitems', stockitemid, extracted_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE extracted_at))) FROM stockitems
    UNION ALL SELECT 'lookups', lookupid || ' ' || listname, extracted_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE extracted_at))) FROM lookups
    UNION ALL SELECT 'customertransactions', customertransactionid, extracted_at,
           to_json(struct_pack(*COLUMNS(* EXCLUDE extracted_at))) FROM customertransactions
),
steps AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY table_name ORDER BY extracted_at) AS next_at
    FROM (SELECT DISTINCT table_name, extracted_at FROM records)
),
carried AS (
    SELECT table_name, id, next_at AS extracted_at, content AS old_content
    FROM records JOIN steps USING (table_name, extracted_at) WHERE next_at IS NOT NULL
),
loads AS (
    SELECT table_name, extracted_at AS loaded_at, count(content) AS rows_total,
           count(*) FILTER (old_content IS NULL) AS rows_inserted,
           count(*) FILTER (content <> old_content) AS rows_updated,
           count(*) FILTER (content IS NULL) AS rows_deleted,
           rows_inserted + rows_updated + rows_deleted > 0 AS changed
    FROM records FULL JOIN carried USING (table_name, id, extracted_at)
    GROUP BY table_name, extracted_at
)
SELECT table_name, loaded_at, 'snapshot' AS strategy,
       if(changed, count(*) FILTER (changed) OVER (PARTITION BY table_name ORDER BY loaded_at), NULL)
           AS snapshot_id,
       rows_total, rows_inserted, rows_updated, rows_deleted, 'SUCCESS' AS status
FROM loads
