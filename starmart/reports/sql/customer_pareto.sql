SELECT row_number() OVER ranking AS position, *,
       CASE WHEN revenue IS NOT NULL
            THEN (sum(revenue) OVER ranking)::DOUBLE * 100 / nullif(sum(revenue) OVER (), 0)::DOUBLE
       END AS cum_pct
FROM (
    SELECT customer, category, sum(extendedprice)::DECIMAL(20, 2) AS revenue
    FROM sales_star GROUP BY ALL
)
WINDOW ranking AS (ORDER BY revenue DESC NULLS LAST, customer, category)
