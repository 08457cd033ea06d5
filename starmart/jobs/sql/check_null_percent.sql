WITH counts(table_name, column_name, row_count, filled) AS (
    SELECT 'people', 'personid', count(*), count(personid) FROM people
    UNION ALL SELECT 'customers', 'customerid', count(*), count(customerid) FROM customers
    UNION ALL SELECT 'cities', 'cityid', count(*), count(cityid) FROM cities
    UNION ALL SELECT 'stockitems', 'stockitemid', count(*), count(stockitemid) FROM stockitems
    UNION ALL SELECT 'lookups', 'lookupid', count(*), count(lookupid) FROM lookups
    UNION ALL SELECT 'invoices', 'customerid', count(*), count(customerid) FROM invoices
    UNION ALL
    SELECT 'invoices', 'salespersonpersonid', count(*), count(salespersonpersonid) FROM invoices
    UNION ALL SELECT 'invoices', 'accountspersonid', count(*), count(accountspersonid) FROM invoices
    UNION ALL SELECT 'invoices', 'deliverymethodid', count(*), count(deliverymethodid) FROM invoices
    UNION ALL SELECT 'invoicelines', 'invoiceid', count(*), count(invoiceid) FROM invoicelines
    UNION ALL SELECT 'invoicelines', 'stockitemid', count(*), count(stockitemid) FROM invoicelines
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       coalesce(null_count * 100 / nullif(row_count, 0), 0) AS null_pct, null_pct > 5 AS failed
FROM counts
