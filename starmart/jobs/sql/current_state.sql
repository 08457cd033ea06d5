WITH steps AS (
    SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_at
    FROM (SELECT DISTINCT extracted_at FROM customertransactions)
),
carried AS (
    SELECT t.* REPLACE (next_at AS extracted_at)
    FROM customertransactions t JOIN steps USING (extracted_at) WHERE next_at IS NOT NULL
),
changes AS (
    SELECT c.*, if(carried.customertransactionid IS NULL, 'INSERT', 'UPDATE') AS op
    FROM (FROM customertransactions EXCEPT FROM carried) c
    LEFT JOIN carried USING (customertransactionid, extracted_at)
    UNION ALL
    SELECT *, 'DELETE'
    FROM carried ANTI JOIN customertransactions USING (customertransactionid, extracted_at)
)
SELECT * EXCLUDE (extracted_at, op), dense_rank() OVER (ORDER BY extracted_at) AS _snapshot_id,
       op AS _change_op
FROM changes
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY customertransactionid) AND op <> 'DELETE'
