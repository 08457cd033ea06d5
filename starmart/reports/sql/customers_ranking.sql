SELECT (row_number() OVER (ORDER BY sum(extendedprice) DESC NULLS FIRST, customer, category))::INT
           AS position,
       customer, category, sum(extendedprice)::DECIMAL(20, 2) AS revenue,
       sum(lineprofit)::DECIMAL(20, 2) AS profit, count(DISTINCT invoiceid) AS invoices
FROM sales_star GROUP BY customer, category ORDER BY position LIMIT 50
