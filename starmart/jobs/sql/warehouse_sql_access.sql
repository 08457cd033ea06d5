WITH times AS (
    SELECT coalesce(min(extracted_at), TIMESTAMP '2025-02-01') AS first_at,
           coalesce(max(extracted_at), TIMESTAMP '2025-02-01') AS last_at
    FROM customers
),
first_mark AS (
    SELECT greatest(DATE '1900-01-01', max(invoicedate)) AS day
    FROM headers, times WHERE arrived_at <= first_at
),
phases AS (
    SELECT unnest(['setup', 'first', 'second', 'repaired']) AS phase,
           unnest([NULL, first_at, last_at, last_at]) AS run_at, first_at
    FROM times
),
loads AS (
    SELECT phase, if(phase = 'second', first_at, run_at) AS load_at, DATE '1900-01-01' AS after
    FROM phases
    UNION ALL
    SELECT 'second', last_at, day FROM times, first_mark
),
loaded AS (FROM loads JOIN headers ON arrived_at <= load_at AND invoicedate > after),
seen AS (
    SELECT phase, source, max(extracted_at) FILTER (extracted_at <= run_at) AS newest,
           max(extracted_at) FILTER (extracted_at <= first_at) AS oldest
    FROM phases,
         (FROM extract_times UNION SELECT 'transactions', extracted_at FROM customertransactions)
    GROUP BY ALL
),
members AS (
    SELECT DISTINCT phase, source, id
    FROM (
        SELECT 'people' AS source, personid AS id, extracted_at FROM people
        UNION ALL SELECT 'customers', customerid, extracted_at FROM customers
        UNION ALL SELECT 'cities', cityid, extracted_at FROM cities
        UNION ALL SELECT 'items', stockitemid, extracted_at FROM stockitems
    )
    JOIN seen USING (source)
    WHERE extracted_at IN (oldest, newest) AND phase <> 'setup'
),
sold AS (
    SELECT h.phase, extendedprice, stockitemid, salespersonpersonid, deliverycityid
    FROM loaded h
    JOIN lines l ON l.invoiceid = h.invoiceid AND l.arrived_at <= load_at
    LEFT JOIN seen s ON s.phase = h.phase AND source = 'customers'
    LEFT JOIN customers c ON c.extracted_at = newest AND c.customerid = h.customerid
),
starred AS (
    FROM sold s
    SEMI JOIN members i ON i.phase = s.phase AND i.source = 'items' AND i.id = stockitemid
    SEMI JOIN members e ON e.phase = s.phase AND e.source = 'people' AND e.id = salespersonpersonid
    SEMI JOIN members c ON c.phase = s.phase AND c.source = 'cities' AND c.id = deliverycityid
),
owed AS (
    SELECT phase, outstandingbalance
    FROM loaded JOIN seen USING (phase) JOIN customertransactions USING (invoiceid)
    WHERE source = 'transactions' AND extracted_at = newest
)
SELECT phase,
       (SELECT coalesce(max(invoicedate), DATE '1900-01-01') FROM loaded WHERE phase = p.phase)
           AS watermark,
       (SELECT count(*) FROM loaded WHERE phase = p.phase) AS invoices,
       (SELECT count(*) FROM sold WHERE phase = p.phase) AS lines,
       (SELECT count(*) FROM members WHERE phase = p.phase AND source = 'customers') AS customers,
       (SELECT coalesce(sum(extendedprice), 0) FROM sold WHERE phase = p.phase)::DECIMAL(20, 2)
           AS revenue,
       (SELECT coalesce(sum(extendedprice), 0) FROM starred WHERE phase = p.phase)::DECIMAL(20, 2)
           AS star_revenue,
       (SELECT coalesce(sum(outstandingbalance), 0) FROM owed WHERE phase = p.phase)::DECIMAL(20, 2)
           AS outstanding
FROM phases p
