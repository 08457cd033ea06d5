SELECT category, coalesce(s.brand, '(no brand)') AS brand,
       sum(extendedprice)::DECIMAL(20, 2) AS revenue
FROM sales_star s GROUP BY category, s.brand HAVING revenue > 0 ORDER BY revenue DESC, 1, 2
