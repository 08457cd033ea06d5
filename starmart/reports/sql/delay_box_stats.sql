SELECT coalesce(delivery_method, '(none)') AS delivery_method, count(*) AS invoices,
       min(paymentdelay_days) AS min_delay,
       quantile_cont(paymentdelay_days, 0.25) AS q1,
       quantile_cont(paymentdelay_days, 0.5) AS median,
       quantile_cont(paymentdelay_days, 0.75) AS q3,
       max(paymentdelay_days) AS max_delay
FROM invoice_star GROUP BY 1
