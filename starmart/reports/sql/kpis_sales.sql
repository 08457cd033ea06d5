SELECT coalesce(sum(extendedprice), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(lineprofit), 0)::DECIMAL(20, 2) AS profit,
       coalesce(sum(quantity), 0)::BIGINT AS qty,
       count(DISTINCT customerid) AS active_customers,
       count(DISTINCT stockitemid) AS products_sold,
       count(*) AS lines,
       coalesce(profit::DOUBLE * 100 / nullif(revenue, 0)::DOUBLE, 0) AS margin_pct
FROM sales_star
WHERE year BETWEEN 2023 AND 2024 AND category IN ('Corner Shop', 'Garden Centre', 'Cash | Carry')
