WITH RECURSIVE links AS (
    SELECT c.customerid, p.customerid AS payer
    FROM new_customers c LEFT JOIN new_customers p ON p.customerid = c.billtocustomerid
),
reach AS (
    SELECT customerid, payer FROM links
    UNION SELECT reach.customerid, links.payer FROM reach JOIN links ON links.customerid = reach.payer
),
heads AS (
    SELECT customerid FROM links WHERE payer IS NULL
    UNION SELECT customerid FROM reach GROUP BY customerid HAVING min(payer) = customerid
),
tree AS (
    SELECT customerid, customerid AS head_customerid, 0 AS depth FROM heads
    UNION ALL
    SELECT links.customerid, head_customerid, depth + 1
    FROM tree JOIN links ON payer = tree.customerid AND links.customerid <> head_customerid
),
balances AS (SELECT customerid, sum(outstandingbalance) AS owed FROM new_transactions GROUP BY ALL)
SELECT tree.*, coalesce(owed, 0)::DECIMAL(20, 2) AS outstanding,
       coalesce(sum(owed) OVER (PARTITION BY head_customerid), 0)::DECIMAL(20, 2)
           AS group_outstanding
FROM tree LEFT JOIN balances USING (customerid)
