WITH daily AS (
    SELECT salesterritory, invoicedate AS date, sum(extendedprice) AS sold
    FROM sales_star GROUP BY ALL
),
days AS (
    SELECT date, year(date + INTERVAL 6 MONTH)::INT AS fiscal_year,
           quarter(date + INTERVAL 6 MONTH)::INT AS fiscal_quarter,
           month(date + INTERVAL 6 MONTH)::INT AS fiscal_month, dayname(date) AS weekday,
           strftime(date, '%m-%d') IN ('01-01', '05-01', '12-25') AS is_holiday
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
          FROM daily)
)
SELECT t.salesterritory, days.*, coalesce(sold, 0)::DECIMAL(20, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY t.salesterritory, fiscal_year ORDER BY days.date))
           ::DECIMAL(20, 2) AS fiscal_ytd
FROM (SELECT DISTINCT salesterritory FROM daily) t
CROSS JOIN days
LEFT JOIN daily d ON d.date = days.date AND d.salesterritory IS NOT DISTINCT FROM t.salesterritory
