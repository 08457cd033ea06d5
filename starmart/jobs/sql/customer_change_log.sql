WITH steps AS (
    SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_at
    FROM (SELECT DISTINCT extracted_at FROM customers)
),
carried AS (
    SELECT customers.* REPLACE (next_at AS extracted_at)
    FROM customers JOIN steps USING (extracted_at) WHERE next_at IS NOT NULL
),
changes AS (
    SELECT c.*, if(carried.customerid IS NULL, 'INSERT', 'UPDATE') AS op
    FROM (FROM customers EXCEPT FROM carried) c LEFT JOIN carried USING (customerid, extracted_at)
    UNION ALL
    SELECT *, 'DELETE' FROM carried ANTI JOIN customers USING (customerid, extracted_at)
)
SELECT * EXCLUDE (extracted_at, op), dense_rank() OVER (ORDER BY extracted_at) AS _snapshot_id,
       extracted_at AS _loaded_at, op AS _change_op, 'wholesale' AS _source
FROM changes
