SELECT salesterritory, sum(extendedprice)::DECIMAL(20, 2) AS revenue,
       sum(lineprofit)::DECIMAL(20, 2) AS profit
FROM sales_star GROUP BY ALL ORDER BY revenue DESC NULLS FIRST, salesterritory
