WITH oldest AS (FROM customertransactions QUALIFY extracted_at = min(extracted_at) OVER ())
SELECT customertransactionid,
       CASE WHEN o.extracted_at IS NULL THEN 'added' WHEN n.extracted_at IS NULL THEN 'removed'
            ELSE 'common' END AS membership
FROM new_transactions n FULL JOIN oldest o USING (customertransactionid)
