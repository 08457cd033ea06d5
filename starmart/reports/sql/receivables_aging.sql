WITH aged AS (SELECT *, max(invoicedate) OVER () - invoicedate AS age FROM invoice_star),
bands(min_age, max_age) AS (VALUES (0, 30), (31, 60), (61, 90), (91, 365), (366, NULL))
SELECT salesterritory, min_age, max_age, count(*) AS invoices,
       sum(outstandingbalance)::DECIMAL(20, 2) AS outstanding
FROM aged JOIN bands ON age BETWEEN min_age AND coalesce(max_age, age)
GROUP BY ALL
