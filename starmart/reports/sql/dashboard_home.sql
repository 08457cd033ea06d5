SELECT coalesce(sum(extendedprice), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(lineprofit), 0)::DECIMAL(20, 2) AS profit,
       (SELECT count(*) FROM invoice_star) AS invoices,
       (SELECT coalesce(sum(invoiceamount)::DOUBLE / count(invoiceamount), 0)
        FROM invoice_star) AS avg_invoice,
       coalesce(sum(quantity), 0)::BIGINT AS qty,
       (SELECT coalesce(sum(outstandingbalance), 0)::DECIMAL(20, 2)
        FROM invoice_star) AS outstanding,
       count(DISTINCT customerid) AS active_customers,
       count(DISTINCT stockitemid) AS products_sold,
       coalesce(profit::DOUBLE * 100 / nullif(revenue, 0)::DOUBLE, 0) AS margin_pct
FROM sales_star
