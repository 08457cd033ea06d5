SELECT year, month, sum(extendedprice)::DECIMAL(20, 2) AS revenue,
       sum(lineprofit)::DECIMAL(20, 2) AS profit, make_date(year, month, 1) AS period
FROM sales_star GROUP BY year, month ORDER BY year, month
