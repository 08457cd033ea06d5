SELECT grain, period,
       (row_number() OVER (PARTITION BY grain, period ORDER BY revenue DESC, product, brand))::INT
           AS position,
       product, brand, revenue
FROM (
    SELECT grain, date_trunc(grain, invoicedate)::DATE AS period, product, brand,
           sum(extendedprice)::DECIMAL(20, 2) AS revenue
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM sales_star)
    GROUP BY ALL
)
WHERE revenue IS NOT NULL
QUALIFY position <= 20
