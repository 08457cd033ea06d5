SELECT salesterritory, sum(outstandingbalance)::DECIMAL(20, 2) AS outstanding,
       sum(invoiceamount)::DECIMAL(20, 2) AS invoiced
FROM invoice_star GROUP BY ALL ORDER BY outstanding DESC, salesterritory
