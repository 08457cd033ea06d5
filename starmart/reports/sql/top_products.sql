SELECT (row_number() OVER (ORDER BY sum(extendedprice) DESC NULLS FIRST, product, brand))::INT
           AS position,
       product, brand, sum(extendedprice)::DECIMAL(20, 2) AS revenue,
       sum(lineprofit)::DECIMAL(20, 2) AS profit, sum(quantity)::BIGINT AS quantity
FROM sales_star GROUP BY product, brand ORDER BY position LIMIT 20
