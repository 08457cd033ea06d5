WITH chosen AS (
    FROM sales_star
    WHERE year BETWEEN 2022 AND 2024
      AND category IN ('Corner Shop', 'Garden Centre', 'Cash | Carry')
      AND salesterritory IN ('Amber Coast', 'Lake Belt', 'Twin Rivers')
),
named AS (
    SELECT *, unnest([['month', strftime(invoicedate, '%Y-%m'), NULL],
                      ['category_year', category, year::VARCHAR],
                      ['territory', salesterritory, NULL], ['country', country, salesterritory],
                      ['product', product, brand], ['customer', customer, category],
                      ['mix', category, brand], ['salesperson', salesperson, NULL]]) AS names
    FROM chosen
)
SELECT names[1] AS report, names[2] AS member, names[3] AS detail, count(*) AS lines,
       sum(extendedprice)::DECIMAL(20, 2) AS revenue, sum(lineprofit)::DECIMAL(20, 2) AS profit,
       sum(quantity)::BIGINT AS quantity,
       if(report IN ('customer', 'salesperson'), count(DISTINCT invoiceid), NULL) AS invoices,
       NULL::BIGINT AS active_customers, NULL::BIGINT AS products_sold
FROM named
WHERE report <> 'salesperson' OR issalesperson = 1
GROUP BY 1, 2, 3
HAVING report <> 'mix' OR revenue > 0
UNION ALL
SELECT 'total', NULL, NULL, count(*), coalesce(sum(extendedprice), 0)::DECIMAL(20, 2),
       coalesce(sum(lineprofit), 0)::DECIMAL(20, 2), coalesce(sum(quantity), 0)::BIGINT, NULL,
       count(DISTINCT customerid), count(DISTINCT stockitemid)
FROM chosen
