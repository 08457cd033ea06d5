SELECT 'stg_employees' AS table_name, count(*) AS row_count, count(*) - count(fullname) AS missing
FROM new_people
UNION ALL SELECT 'stg_customers', count(*), count(*) - count(category) FROM staged_customers
UNION ALL SELECT 'stg_locations', count(*), count(*) - count(country) FROM staged_locations
UNION ALL SELECT 'stg_products', count(*), count(*) - count(brand) FROM new_items
UNION ALL SELECT 'stg_fact_sales', count(*), count(*) - count(deliverycityid) FROM staged_sales
UNION ALL SELECT 'stg_fact_invoices', count(*), count(*) - count(invoiceamount) FROM staged_invoices
UNION ALL
SELECT 'stg_' || listname, count(lookupid), count(lookupid) - count(lookupname)
FROM (SELECT unnest(['deliverymethods', 'paymentmethods', 'transactiontypes']) AS listname)
LEFT JOIN new_lookups USING (listname) GROUP BY listname
