SELECT 'bronze' AS layer, '_load_control' AS table_name, 10 AS column_count, count(*) AS row_count
FROM load_control
UNION ALL
SELECT 'gold', *, 0
FROM (
    VALUES ('dimdate', 5), ('factsales', 12), ('factinvoices', 11), ('dimemployee', 7),
           ('dimcustomer', 7), ('dimlocation', 9), ('dimproduct', 7), ('dimdeliverymethod', 6),
           ('dimpaymentmethod', 6)
)
