SELECT *, (row_number() OVER (ORDER BY quantity DESC NULLS LAST, revenue_rank))::INT AS quantity_rank
FROM (
    SELECT salesperson, sum(extendedprice)::DECIMAL(20, 2) AS revenue,
           sum(lineprofit)::DECIMAL(20, 2) AS profit, count(DISTINCT invoiceid) AS invoices,
           sum(quantity)::BIGINT AS quantity,
           (row_number() OVER (ORDER BY sum(extendedprice) DESC NULLS FIRST, salesperson))::INT
               AS revenue_rank
    FROM sales_star WHERE issalesperson = 1 GROUP BY salesperson
)
WHERE revenue_rank <= 15
