SELECT invoiceid, coalesce(delivery_method, '(none)') AS delivery_method, paymentdelay_days,
       invoiceamount
FROM invoice_star
