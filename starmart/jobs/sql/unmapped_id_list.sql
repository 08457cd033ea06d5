SELECT fact, business_key, id, count(*) AS row_count
FROM staged_ids
JOIN roles USING (fact, business_key)
ANTI JOIN open_members USING (dimension, id)
GROUP BY ALL
