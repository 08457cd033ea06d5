WITH counts(rule, subject, violations) AS (
    SELECT 'primary_key', 'invoices.invoiceid', count(*)
    FROM (SELECT 1 FROM invoices GROUP BY invoiceid HAVING count(*) > 1)
    UNION ALL SELECT 'primary_key', 'invoicelines.invoicelineid', count(*)
    FROM (SELECT 1 FROM invoicelines GROUP BY invoicelineid HAVING count(*) > 1)
    UNION ALL SELECT 'not_null', 'invoices.invoiceid', count(*) - count(invoiceid) FROM invoices
    UNION ALL SELECT 'not_null', 'invoicelines.invoiceid', count(*) - count(invoiceid)
    FROM invoicelines
    UNION ALL SELECT 'foreign_key', 'invoicelines.stockitemid', count(stockitemid)
    FROM invoicelines ANTI JOIN stockitems USING (stockitemid)
    UNION ALL SELECT 'foreign_key', 'invoices.customerid', count(customerid)
    FROM invoices ANTI JOIN customers USING (customerid)
    UNION ALL SELECT 'foreign_key', 'invoices.salespersonpersonid', count(salespersonpersonid)
    FROM invoices ANTI JOIN people ON personid = salespersonpersonid
    UNION ALL SELECT 'foreign_key', 'invoices.accountspersonid', count(accountspersonid)
    FROM invoices ANTI JOIN people ON personid = accountspersonid
    UNION ALL SELECT 'foreign_key', 'invoices.deliverymethodid', count(deliverymethodid)
    FROM invoices ANTI JOIN lookups ON listname = 'deliverymethods' AND lookupid = deliverymethodid
    UNION ALL SELECT 'max_length', 'customers.customername', count(*)
    FROM customers WHERE length(customername) > 255
    UNION ALL SELECT 'max_length', 'people.fullname', count(*)
    FROM people WHERE length(fullname) > 255
    UNION ALL SELECT 'max_length', 'stockitems.stockitemname', count(*)
    FROM stockitems WHERE length(stockitemname) > 255
)
SELECT *, violations > 0 AS failed FROM counts
