WITH steps AS (
    SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_at
    FROM (SELECT DISTINCT extracted_at FROM stockitems)
),
carried AS (
    SELECT stockitems.* REPLACE (next_at AS extracted_at)
    FROM stockitems JOIN steps USING (extracted_at) WHERE next_at IS NOT NULL
),
appeared AS (FROM stockitems EXCEPT FROM carried),
vanished AS (FROM carried EXCEPT FROM stockitems)
SELECT * EXCLUDE extracted_at FROM appeared
WHERE extracted_at = (SELECT max(extracted_at) FROM (FROM appeared UNION ALL FROM vanished))
