WITH monthly AS (
    SELECT salesterritory, year * 12 + month - 1 AS t, sum(extendedprice) AS revenue
    FROM sales_star GROUP BY ALL
),
spans AS (
    SELECT DISTINCT salesterritory, min(t) OVER () AS first_t, max(t) OVER () AS last_t FROM monthly
),
series AS (
    SELECT g.*, coalesce(revenue, 0)::DOUBLE AS y
    FROM (SELECT salesterritory, last_t, unnest(range(first_t, last_t + 1)) AS t FROM spans) g
    LEFT JOIN monthly m ON m.salesterritory IS NOT DISTINCT FROM g.salesterritory AND m.t = g.t
),
fits AS (
    SELECT salesterritory, last_t, if(count(*) > 1, regr_slope(y, t), 0) AS slope,
           avg(y) AS mean_y, avg(t) AS mean_t
    FROM series GROUP BY ALL
),
ahead AS (SELECT *, unnest(range(last_t + 1, last_t + 13)) AS t FROM fits)
SELECT a.salesterritory, make_date(a.t // 12, a.t % 12 + 1, 1) AS period, slope,
       mean_y + slope * (a.t - mean_t) + coalesce(avg(y - mean_y - slope * (s.t - mean_t)), 0)
           AS forecast
FROM ahead a
LEFT JOIN series s ON s.salesterritory IS NOT DISTINCT FROM a.salesterritory AND s.t % 12 = a.t % 12
GROUP BY a.salesterritory, a.t, slope, mean_y, mean_t
