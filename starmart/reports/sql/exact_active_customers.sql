SELECT ['month', 'year', NULL, 'total'][grouping(year, month) + 1] AS level, year, month,
       count(*) AS lines, count(DISTINCT customerid) AS active_customers,
       count(DISTINCT stockitemid) AS products_sold, count(DISTINCT invoiceid) AS invoices
FROM sales_star GROUP BY ROLLUP (year, month)
