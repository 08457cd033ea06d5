SELECT saleskey, invoiceid, strftime(invoicedate, '%Y%m%d')::INT AS datekey,
       e.surrogate AS employeekey, c.surrogate AS customerkey, p.surrogate AS productkey,
       l.surrogate AS locationkey, e.id AS personid, c.id AS customerid, p.id AS stockitemid,
       l.id AS locationid, quantity, unitprice, taxamount, extendedprice, lineprofit
FROM staged_sales s
LEFT JOIN open_members e ON e.dimension = 'dimemployee' AND e.id = s.salespersonpersonid
LEFT JOIN open_members c ON c.dimension = 'dimcustomer' AND c.id = s.customerid
LEFT JOIN open_members p ON p.dimension = 'dimproduct' AND p.id = s.stockitemid
LEFT JOIN open_members l ON l.dimension = 'dimlocation' AND l.id = s.deliverycityid
