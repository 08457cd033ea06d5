SELECT count(*) AS invoices,
       coalesce(sum(invoiceamount)::DOUBLE / count(invoiceamount), 0) AS avg_invoice,
       coalesce(sum(paymentdelay_days)::DOUBLE / count(*), 0) AS avg_delay,
       coalesce(sum(outstandingbalance), 0)::DECIMAL(20, 2) AS outstanding
FROM invoice_star
WHERE year BETWEEN 2023 AND 2024 AND salesterritory IN ('Amber Coast', 'Lake Belt', 'Twin Rivers')
