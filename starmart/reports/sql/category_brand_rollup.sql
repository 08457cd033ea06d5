SELECT ['brand', 'category', NULL, 'total'][grouping(category, brand) + 1] AS level,
       category, brand, sum(amount)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT category, coalesce(s.brand, '(no brand)') AS brand, sum(extendedprice) AS amount
    FROM sales_star s GROUP BY category, s.brand HAVING amount > 0
)
GROUP BY ROLLUP (category, brand) HAVING count(*) > 0
