WITH aged AS (
    SELECT * EXCLUDE extracted_at, dense_rank() OVER (ORDER BY extracted_at DESC) AS age
    FROM customertransactions
),
newest AS (SELECT * EXCLUDE age FROM aged WHERE age = 1),
earlier AS (SELECT * EXCLUDE age FROM aged WHERE age = 2)
SELECT *, if(customertransactionid IN (SELECT customertransactionid FROM earlier), 'UPDATE', 'INSERT')
              AS _change_op
FROM (FROM newest EXCEPT FROM earlier)
UNION ALL
SELECT *, 'DELETE' FROM earlier ANTI JOIN newest USING (customertransactionid)
