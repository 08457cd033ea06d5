SELECT salesperson, sum(extendedprice)::DECIMAL(20, 2) AS revenue,
       sum(lineprofit)::DECIMAL(20, 2) AS profit, count(DISTINCT invoiceid) AS invoices,
       sum(quantity)::BIGINT AS quantity
FROM sales_star WHERE issalesperson = 1 GROUP BY ALL ORDER BY revenue DESC NULLS FIRST, salesperson
