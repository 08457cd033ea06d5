WITH contents AS (
    SELECT extracted_at, list(row(*COLUMNS(* EXCLUDE extracted_at)) ORDER BY customerid) AS content
    FROM customers GROUP BY extracted_at
),
changed AS (FROM contents QUALIFY content IS DISTINCT FROM lag(content) OVER (ORDER BY extracted_at))
SELECT *, TIMESTAMP '2025-02-01' AS _loaded_at, (SELECT count(*) FROM changed) AS _source_snapshot
FROM staged_customers
