SELECT year, category, revenue,
       coalesce(sum(revenue) OVER below, 0)::DECIMAL(20, 2) AS band_lower,
       (band_lower + coalesce(revenue, 0))::DECIMAL(20, 2) AS band_upper
FROM (
    SELECT year, category, sum(extendedprice)::DECIMAL(20, 2) AS revenue
    FROM sales_star GROUP BY ALL
)
WINDOW below AS (PARTITION BY year ORDER BY category NULLS LAST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
ORDER BY year, category NULLS LAST
