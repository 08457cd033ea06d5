WITH yearly AS (
    SELECT 'category' AS axis, category AS member, year,
           sum(extendedprice)::DECIMAL(20, 2) AS revenue
    FROM sales_star GROUP BY ALL
    UNION ALL
    SELECT 'territory', salesterritory, year, sum(extendedprice)::DECIMAL(20, 2)
    FROM sales_star GROUP BY ALL
)
SELECT y.*, p.revenue AS previous_revenue,
       CASE WHEN p.revenue > 0 THEN (y.revenue - p.revenue)::DOUBLE * 100 / p.revenue::DOUBLE END
           AS growth_pct
FROM yearly y
LEFT JOIN yearly p
    ON p.axis = y.axis AND p.member IS NOT DISTINCT FROM y.member AND p.year = y.year - 1
