SELECT invoiceid, invoicedate, customerid, count(invoicelineid) AS lines,
       sum(extendedprice)::DECIMAL(20, 2) AS extendedprice, watermark
FROM headers JOIN invoice_watermark ON invoicedate > watermark LEFT JOIN lines USING (invoiceid)
GROUP BY ALL
