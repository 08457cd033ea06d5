-- Terms that the plain SQL statements share.
WITH
white_space AS (
    SELECT string_agg(chr(code::INT), '') AS ws
    FROM (
        SELECT unnest(range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
                      || [8232, 8233, 8239, 8287, 12288]) AS code
    )
),

-- Every extract, with cleaned names.
all_people AS (
    SELECT people.* REPLACE (nullif(trim(fullname, ws), '') AS fullname) FROM people, white_space
),
all_customers AS (
    SELECT customers.* REPLACE (nullif(trim(customername, ws), '') AS customername)
    FROM customers, white_space
),
all_items AS (
    SELECT stockitems.* REPLACE (nullif(trim(stockitemname, ws), '') AS stockitemname,
                                 nullif(trim(brand, ws), '') AS brand)
    FROM stockitems, white_space
),
all_cities AS (
    SELECT cities.* REPLACE (nullif(trim(cityname, ws), '') AS cityname) FROM cities, white_space
),
all_states AS (
    SELECT stateprovinces.* REPLACE (nullif(trim(stateprovincename, ws), '') AS stateprovincename,
                                     nullif(trim(salesterritory, ws), '') AS salesterritory)
    FROM stateprovinces, white_space
),
all_countries AS (
    SELECT countries.* REPLACE (nullif(trim(ountryname, ws), '') AS ountryname)
    FROM countries, white_space
),
all_lookups AS (
    SELECT lookups.* REPLACE (nullif(trim(lookupname, ws), '') AS lookupname)
    FROM lookups, white_space
),

-- The newest extracts, and invoices and lines without repeats.
new_people AS (FROM all_people QUALIFY extracted_at = max(extracted_at) OVER ()),
new_customers AS (FROM all_customers QUALIFY extracted_at = max(extracted_at) OVER ()),
new_items AS (FROM all_items QUALIFY extracted_at = max(extracted_at) OVER ()),
new_cities AS (FROM all_cities QUALIFY extracted_at = max(extracted_at) OVER ()),
new_states AS (FROM all_states QUALIFY extracted_at = max(extracted_at) OVER ()),
new_countries AS (FROM all_countries QUALIFY extracted_at = max(extracted_at) OVER ()),
new_lookups AS (FROM all_lookups QUALIFY extracted_at = max(extracted_at) OVER ()),
new_transactions AS (FROM customertransactions QUALIFY extracted_at = max(extracted_at) OVER ()),
headers AS (SELECT DISTINCT * FROM invoices),
lines AS (SELECT DISTINCT * FROM invoicelines),

-- Staging.
staged_customers AS (
    SELECT customerid, customername, lookupname AS category, deliverycityid
    FROM new_customers
    LEFT JOIN new_lookups ON listname = 'customercategories' AND lookupid = customercategoryid
),
staged_locations AS (
    SELECT cityid AS locationid, cityname AS city, stateprovincename AS state,
           ountryname AS country, salesterritory
    FROM new_cities
    LEFT JOIN new_states USING (stateprovinceid)
    LEFT JOIN new_countries USING (countryid)
),
settlements AS (
    SELECT invoiceid, coalesce(sum(outstandingbalance), 0)::DECIMAL(20, 2) AS outstandingbalance,
           max(finalizationdate) AS finalizationdate, min(transactiondate) AS transactiondate
    FROM new_transactions WHERE invoiceid IS NOT NULL GROUP BY invoiceid
),
amounts AS (
    SELECT invoiceid, coalesce(sum(extendedprice), 0)::DECIMAL(20, 2) AS invoiceamount
    FROM lines WHERE invoiceid IS NOT NULL GROUP BY invoiceid
),
staged_invoices AS (
    SELECT invoiceid, invoicedate, salespersonpersonid, accountspersonid, customerid,
           deliverycityid, deliverymethodid, invoiceamount,
           coalesce(finalizationdate - invoicedate, 0)::INT AS paymentdelay_days,
           coalesce(outstandingbalance, 0)::DECIMAL(20, 2) AS outstandingbalance
    FROM headers
    LEFT JOIN staged_customers USING (customerid)
    LEFT JOIN amounts USING (invoiceid)
    LEFT JOIN settlements USING (invoiceid)
),
staged_sales AS (
    SELECT invoicelineid AS saleskey, invoiceid, invoicedate, salespersonpersonid, accountspersonid,
           customerid, stockitemid, deliverycityid, deliverymethodid,
           quantity, unitprice, taxamount, extendedprice, lineprofit
    FROM lines LEFT JOIN headers USING (invoiceid) LEFT JOIN staged_customers USING (customerid)
),

-- The two stars.
invoice_star AS (
    SELECT i.*, year(invoicedate)::INT AS year, month(invoicedate)::INT AS month,
           customername AS customer, category, city, country, salesterritory,
           lookupname AS delivery_method, personid, fullname AS salesperson, issalesperson
    FROM staged_invoices i
    JOIN staged_customers c USING (customerid)
    JOIN staged_locations ON locationid = c.deliverycityid
    LEFT JOIN new_lookups ON listname = 'deliverymethods' AND lookupid = deliverymethodid
    LEFT JOIN new_people ON personid = salespersonpersonid
    WHERE invoicedate IS NOT NULL
),
sales_star AS (
    SELECT invoice_star.*, invoicelineid AS saleskey, stockitemid, stockitemname AS product, brand,
           quantity, extendedprice, lineprofit
    FROM lines JOIN invoice_star USING (invoiceid) JOIN new_items USING (stockitemid)
    WHERE personid IS NOT NULL
),

-- Each run, with the extract of every table that it sees.
extract_times AS (
    SELECT 'people' AS source, extracted_at FROM people
    UNION SELECT 'customers', extracted_at FROM customers
    UNION SELECT 'cities', extracted_at FROM cities
    UNION SELECT 'states', extracted_at FROM stateprovinces
    UNION SELECT 'countries', extracted_at FROM countries
    UNION SELECT 'items', extracted_at FROM stockitems
    UNION SELECT 'lookups', extracted_at FROM lookups
),
runs AS (
    SELECT run_at,
           max(extracted_at) FILTER (source = 'people') AS people_at,
           max(extracted_at) FILTER (source = 'customers') AS customers_at,
           max(extracted_at) FILTER (source = 'cities') AS cities_at,
           max(extracted_at) FILTER (source = 'states') AS states_at,
           max(extracted_at) FILTER (source = 'countries') AS countries_at,
           max(extracted_at) FILTER (source = 'items') AS items_at,
           max(extracted_at) FILTER (source = 'lookups') AS lookups_at
    FROM (SELECT DISTINCT extracted_at AS run_at FROM extract_times)
    JOIN extract_times ON extracted_at <= run_at
    GROUP BY run_at
),

-- The members of all dimensions as each run sees them, and the versions that follow.
dimension_names AS (
    SELECT unnest(['dimemployee', 'dimcustomer', 'dimlocation', 'dimproduct', 'dimdeliverymethod',
                   'dimpaymentmethod']) AS dimension
),
sightings AS (
    SELECT 'dimemployee' AS dimension, personid AS id, run_at,
           [fullname, issalesperson::VARCHAR] AS attributes
    FROM runs JOIN all_people ON extracted_at = people_at
    UNION ALL
    SELECT 'dimcustomer', customerid, run_at, [customername, lookupname]
    FROM runs JOIN all_customers c ON c.extracted_at = customers_at
    LEFT JOIN all_lookups l ON l.extracted_at = lookups_at AND listname = 'customercategories'
                           AND lookupid = customercategoryid
    UNION ALL
    SELECT 'dimlocation', cityid, run_at, [cityname, stateprovincename, ountryname, salesterritory]
    FROM runs JOIN all_cities c ON c.extracted_at = cities_at
    LEFT JOIN all_states s ON s.extracted_at = states_at AND s.stateprovinceid = c.stateprovinceid
    LEFT JOIN all_countries n ON n.extracted_at = countries_at AND n.countryid = s.countryid
    UNION ALL
    SELECT 'dimproduct', stockitemid, run_at, [stockitemname, brand]
    FROM runs JOIN all_items ON extracted_at = items_at
    UNION ALL
    SELECT 'dim' || rtrim(listname, 's'), lookupid, run_at, [lookupname]
    FROM runs JOIN all_lookups ON extracted_at = lookups_at
    WHERE listname IN ('deliverymethods', 'paymentmethods')
),
versions AS (
    SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY run_at, id) AS surrogate,
           id, (row_number() OVER member)::INT AS version, attributes,
           run_at AS date_from, lead(run_at) OVER member AS date_to
    FROM (
        FROM sightings
        QUALIFY attributes IS DISTINCT FROM
                lag(attributes) OVER (PARTITION BY dimension, id ORDER BY run_at)
    )
    WINDOW member AS (PARTITION BY dimension, id ORDER BY run_at)
),
open_members AS (SELECT dimension, id, surrogate FROM versions WHERE date_to IS NULL),
member_counts AS (
    SELECT dimension, count(id) FILTER (run_at = (SELECT max(run_at) FROM runs)) AS staged,
           count(DISTINCT id) AS gold_current
    FROM dimension_names LEFT JOIN sightings USING (dimension) GROUP BY dimension
),

-- The nine ways in which staged facts name a member, and how often that member is unknown.
roles(fact, business_key, key_column, dimension) AS (
    VALUES ('factsales', 'customerid', 'customerkey', 'dimcustomer'),
           ('factsales', 'salespersonpersonid', 'employeekey', 'dimemployee'),
           ('factsales', 'deliverycityid', 'locationkey', 'dimlocation'),
           ('factsales', 'stockitemid', 'productkey', 'dimproduct'),
           ('factinvoices', 'customerid', 'customerkey', 'dimcustomer'),
           ('factinvoices', 'salespersonpersonid', 'employeekey', 'dimemployee'),
           ('factinvoices', 'deliverycityid', 'locationkey', 'dimlocation'),
           ('factinvoices', 'accountspersonid', 'accountsemployeekey', 'dimemployee'),
           ('factinvoices', 'deliverymethodid', 'deliverymethodkey', 'dimdeliverymethod')
),
staged_ids AS (
    SELECT 'factsales' AS fact, business_key, id FROM staged_sales
    UNPIVOT (id FOR business_key IN (customerid, salespersonpersonid, deliverycityid, stockitemid))
    UNION ALL
    SELECT 'factinvoices', business_key, id FROM staged_invoices
    UNPIVOT (id FOR business_key IN (customerid, salespersonpersonid, deliverycityid,
                                     accountspersonid, deliverymethodid))
),
unmapped_ids AS (
    SELECT fact, business_key, key_column, count(id) FILTER (surrogate IS NULL) AS unmapped
    FROM roles
    LEFT JOIN staged_ids USING (fact, business_key)
    LEFT JOIN open_members USING (dimension, id)
    GROUP BY ALL
),

-- What refreshes at every run load behind a strict watermark.
refreshes AS (
    SELECT run_at, previous_at,
           greatest(DATE '1900-01-01',
                    (SELECT max(invoicedate) FROM headers WHERE arrived_at <= previous_at))
               AS after,
           (SELECT max(extracted_at) FROM customers WHERE extracted_at <= run_at) AS customers_at,
           (SELECT max(extracted_at) FROM customertransactions WHERE extracted_at <= run_at)
               AS transactions_at
    FROM (
        SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS previous_at
        FROM (SELECT run_at FROM runs UNION SELECT extracted_at FROM customertransactions)
    )
),
refreshed_headers AS (
    SELECT headers.*, run_at AS loaded_at
    FROM refreshes JOIN headers ON arrived_at <= run_at AND invoicedate > after
),
refreshed_lines AS (
    SELECT l.*, loaded_at
    FROM refreshed_headers h JOIN lines l ON l.invoiceid = h.invoiceid AND l.arrived_at <= loaded_at
),

invoice_watermark AS (
    SELECT coalesce(max(watermark_date), DATE '1900-01-01') AS watermark
    FROM load_control WHERE table_name = 'invoices' AND status = 'SUCCESS'
)
