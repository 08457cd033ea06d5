WITH contents AS (
    SELECT extracted_at,
           list((personid, fullname, isemployee, issalesperson, emailaddress) ORDER BY personid)
               AS content
    FROM people GROUP BY extracted_at
),
changed AS (FROM contents QUALIFY content IS DISTINCT FROM lag(content) OVER (ORDER BY extracted_at))
SELECT personid, fullname, issalesperson, TIMESTAMP '2025-02-01' AS _loaded_at,
       (SELECT count(*) FROM changed) AS _source_snapshot
FROM new_people
