SELECT invoiceid, invoiceamount FROM amounts
