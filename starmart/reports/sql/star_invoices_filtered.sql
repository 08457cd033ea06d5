SELECT invoiceid, invoicedate, customer, category, salesterritory, delivery_method, salesperson,
       invoiceamount, outstandingbalance, paymentdelay_days
FROM invoice_star
WHERE year BETWEEN 2022 AND 2024 AND delivery_method IN ('Own Van', 'Night Van', 'Rail Pallet')
