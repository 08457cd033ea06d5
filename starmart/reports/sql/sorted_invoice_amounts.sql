SELECT coalesce(delivery_method, '(none)') AS delivery_method,
       list(invoiceamount ORDER BY invoiceamount) AS amounts
FROM invoice_star WHERE invoiceamount IS NOT NULL GROUP BY 1
