-- The mean is rounded in whole hundredths, as division in DuckDB goes through floating point.
SELECT (row_number() OVER (ORDER BY outstanding DESC, customer, category, salesterritory))::INT
           AS position,
       customer, category, salesterritory, outstanding, invoiced,
       (sign(days) * ((200 * abs(days) + n) // (2 * n))::BIGINT * 0.01)::DECIMAL(20, 2) AS avg_delay
FROM (
    SELECT customer, category, salesterritory,
           sum(outstandingbalance)::DECIMAL(20, 2) AS outstanding,
           sum(invoiceamount)::DECIMAL(20, 2) AS invoiced,
           sum(paymentdelay_days) AS days, count(*) AS n
    FROM invoice_star GROUP BY ALL
)
WHERE outstanding > 0 ORDER BY position LIMIT 30
