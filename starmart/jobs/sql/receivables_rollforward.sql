WITH steps AS (
    SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_at
    FROM (SELECT DISTINCT extracted_at FROM customertransactions)
),
held AS (
    SELECT extracted_at, next_at, customertransactionid AS id, customerid,
           coalesce(outstandingbalance, 0) AS balance
    FROM customertransactions JOIN steps USING (extracted_at)
)
SELECT coalesce(p.extracted_at, e.next_at) AS as_of,
       coalesce(p.customerid, e.customerid) AS customerid,
       coalesce(sum(e.balance), 0)::DECIMAL(20, 2) AS opening,
       coalesce(sum(p.balance) FILTER (e.id IS NULL), 0)::DECIMAL(20, 2) AS added,
       coalesce(sum(p.balance - e.balance), 0)::DECIMAL(20, 2) AS changed,
       coalesce(sum(e.balance) FILTER (p.id IS NULL), 0)::DECIMAL(20, 2) AS removed,
       coalesce(sum(p.balance), 0)::DECIMAL(20, 2) AS closing
FROM held p
FULL JOIN (FROM held WHERE next_at IS NOT NULL) e
       ON e.next_at = p.extracted_at AND e.id = p.id
      AND e.customerid IS NOT DISTINCT FROM p.customerid
GROUP BY 1, 2
