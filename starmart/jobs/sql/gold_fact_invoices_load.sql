SELECT invoiceid, strftime(invoicedate, '%Y%m%d')::INT AS datekey, e.id AS personid,
       a.id AS accountspersonid, c.id AS customerid, l.id AS locationid, d.id AS deliverymethodid,
       invoiceamount, paymentdelay_days, outstandingbalance
FROM staged_invoices s
LEFT JOIN open_members e ON e.dimension = 'dimemployee' AND e.id = s.salespersonpersonid
LEFT JOIN open_members a ON a.dimension = 'dimemployee' AND a.id = s.accountspersonid
LEFT JOIN open_members c ON c.dimension = 'dimcustomer' AND c.id = s.customerid
LEFT JOIN open_members l ON l.dimension = 'dimlocation' AND l.id = s.deliverycityid
LEFT JOIN open_members d ON d.dimension = 'dimdeliverymethod' AND d.id = s.deliverymethodid
