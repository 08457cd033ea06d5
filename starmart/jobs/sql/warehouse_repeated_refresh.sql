WITH loaded AS (
    SELECT invoiceid, count(invoicelineid) AS n, sum(extendedprice) AS price
    FROM refreshed_headers LEFT JOIN refreshed_lines USING (invoiceid)
    GROUP BY invoiceid
)
SELECT year(invoicedate)::INT AS year, month(invoicedate)::INT AS month, count(*) AS invoices,
       sum(n)::BIGINT AS lines, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
       sum(outstandingbalance)::DECIMAL(20, 2) AS outstanding, count(*) - count(cityid) AS unplaced
FROM loaded JOIN staged_invoices USING (invoiceid)
LEFT JOIN (SELECT DISTINCT cityid FROM cities) ON cityid = deliverycityid
GROUP BY ALL
