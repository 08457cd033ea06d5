SELECT surrogate AS customerkey, id AS customerid, version, attributes[1] AS customername,
       attributes[2] AS category, date_from, date_to
FROM versions WHERE dimension = 'dimcustomer'
