SELECT (row_number() OVER (ORDER BY revenue DESC NULLS FIRST, country, salesterritory))::INT
           AS position,
       *,
       revenue IS NOT NULL
           AND row_number() OVER (ORDER BY revenue DESC NULLS LAST, country, salesterritory) <= 25
           AS top25
FROM (
    SELECT country, salesterritory, sum(extendedprice)::DECIMAL(20, 2) AS revenue,
           sum(lineprofit)::DECIMAL(20, 2) AS profit
    FROM sales_star GROUP BY ALL
)
ORDER BY position
