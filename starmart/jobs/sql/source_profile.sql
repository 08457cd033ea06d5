WITH sizes(table_name, label, kind, column_count, pk_column, row_count, filled, distinct_keys) AS (
    SELECT 'invoices', 'Customer invoices', 'event', 10, 'invoiceid',
           count(*), count(invoiceid), count(DISTINCT invoiceid) FROM invoices
    UNION ALL SELECT 'invoicelines', 'Invoice lines', 'event', 11, 'invoicelineid',
           count(*), count(invoicelineid), count(DISTINCT invoicelineid) FROM invoicelines
    UNION ALL SELECT 'customertransactions', 'Customer transactions', 'event', 9,
           'customertransactionid', count(*), count(customertransactionid),
           count(DISTINCT customertransactionid) FROM new_transactions
    UNION ALL SELECT 'people', 'Employees and contacts', 'object', 5, 'personid',
           count(*), count(personid), count(DISTINCT personid) FROM new_people
    UNION ALL SELECT 'customers', 'Customers', 'object', 12, 'customerid',
           count(*), count(customerid), count(DISTINCT customerid) FROM new_customers
    UNION ALL SELECT 'stockitems', 'Products / stock items', 'object', 8, 'stockitemid',
           count(*), count(stockitemid), count(DISTINCT stockitemid) FROM new_items
    UNION ALL SELECT 'cities', 'Cities', 'object', 4, 'cityid',
           count(*), count(cityid), count(DISTINCT cityid) FROM new_cities
    UNION ALL SELECT 'stateprovinces', 'State provinces', 'object', 5, 'stateprovinceid',
           count(*), count(stateprovinceid), count(DISTINCT stateprovinceid) FROM new_states
    UNION ALL SELECT 'countries', 'Countries', 'object', 5, 'countryid',
           count(*), count(countryid), count(DISTINCT countryid) FROM new_countries
    UNION ALL SELECT 'lookups', 'Lookups', 'object', 3, 'lookupid',
           count(*), count(lookupid), count(DISTINCT lookupid) FROM new_lookups
)
SELECT table_name, label, kind, row_count, column_count, pk_column,
       row_count - filled AS pk_null_count, distinct_keys AS pk_distinct_count,
       distinct_keys * 100 / nullif(row_count, 0) AS pk_uniqueness_pct
FROM sizes
