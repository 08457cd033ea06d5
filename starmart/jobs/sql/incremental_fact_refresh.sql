WITH keys AS (
    SELECT run_at, dimension, id, max(surrogate) AS key
    FROM refreshes JOIN versions ON date_from <= run_at GROUP BY ALL
),
settled AS (
    SELECT extracted_at AS transactions_at, invoiceid, sum(outstandingbalance) AS balance,
           max(finalizationdate) AS finalized
    FROM customertransactions GROUP BY ALL
),
invoice_rows AS (
    SELECT r.run_at, h.invoiceid, [e.key, c.key, l.key] AS shared,
           [a.key, d.key, (100 * coalesce(balance, 0))::BIGINT,
            coalesce(finalized - invoicedate, 0)] AS own
    FROM refreshes r
    JOIN refreshed_headers h ON loaded_at <= r.run_at
    LEFT JOIN settled USING (transactions_at, invoiceid)
    LEFT JOIN customers p ON p.extracted_at = customers_at AND p.customerid = h.customerid
    LEFT JOIN (FROM keys WHERE dimension = 'dimemployee') e
           ON e.run_at = r.run_at AND e.id = salespersonpersonid
    LEFT JOIN (FROM keys WHERE dimension = 'dimcustomer') c
           ON c.run_at = r.run_at AND c.id = h.customerid
    LEFT JOIN (FROM keys WHERE dimension = 'dimlocation') l
           ON l.run_at = r.run_at AND l.id = deliverycityid
    LEFT JOIN (FROM keys WHERE dimension = 'dimemployee') a
           ON a.run_at = r.run_at AND a.id = accountspersonid
    LEFT JOIN (FROM keys WHERE dimension = 'dimdeliverymethod') d
           ON d.run_at = r.run_at AND d.id = h.deliverymethodid
),
fact_rows AS (
    SELECT 'factinvoices' AS fact, run_at, invoiceid AS id, shared || own AS held FROM invoice_rows
    UNION ALL
    SELECT 'factsales', i.run_at, invoicelineid, shared || [key]
    FROM invoice_rows i
    JOIN refreshed_lines USING (invoiceid)
    LEFT JOIN (FROM keys WHERE dimension = 'dimproduct') k
           ON k.run_at = i.run_at AND k.id = stockitemid
),
compared AS (
    SELECT *, lag(held) OVER (PARTITION BY fact, id ORDER BY run_at) AS earlier FROM fact_rows
)
SELECT fact, run_at, count(id) FILTER (earlier IS NULL) AS inserted,
       count(earlier) FILTER (held IS DISTINCT FROM earlier) AS updated,
       count(earlier) FILTER (held IS NOT DISTINCT FROM earlier) AS unchanged
FROM (SELECT run_at, unnest(['factsales', 'factinvoices']) AS fact FROM refreshes)
LEFT JOIN compared USING (fact, run_at)
GROUP BY ALL
