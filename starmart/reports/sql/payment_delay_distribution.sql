SELECT invoiceid, paymentdelay_days FROM invoice_star
