-- Means are rounded in whole cents, as division in DuckDB goes through floating point.
SELECT coalesce(delivery_method, '(none)') AS delivery_method, invoices,
       (sign(days) * ((200 * abs(days) + invoices) // (2 * invoices))::BIGINT * 0.01)
           ::DECIMAL(20, 2) AS avg_delay_days,
       (sign(cents) * ((2 * abs(cents) + priced) // (2 * priced))::BIGINT * 0.01)
           ::DECIMAL(20, 2) AS avg_invoice
FROM (
    SELECT delivery_method, count(*) AS invoices, sum(paymentdelay_days) AS days,
           count(invoiceamount) AS priced, sum((invoiceamount * 100)::HUGEINT) AS cents
    FROM invoice_star GROUP BY ALL
)
ORDER BY invoices DESC, 1
