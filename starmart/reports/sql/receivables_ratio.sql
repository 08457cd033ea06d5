SELECT coalesce(sum(outstandingbalance), 0)::DECIMAL(20, 2) AS total_outstanding,
       coalesce(sum(invoiceamount), 0)::DECIMAL(20, 2) AS total_invoiced,
       coalesce(total_outstanding::DOUBLE * 100 / nullif(total_invoiced, 0)::DOUBLE, 0) AS ar_ratio
FROM invoice_star
