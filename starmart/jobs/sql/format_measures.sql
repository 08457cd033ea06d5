SELECT is_total, stockitemid,
       coalesce('$' || CASE WHEN abs(revenue) >= 1e6 THEN format('{:,.2f}M', revenue / 1e6)
                            WHEN abs(revenue) >= 1e3 THEN format('{:,.1f}K', revenue / 1e3)
                            ELSE format('{:,.0f}', revenue) END, '—') AS revenue_text,
       coalesce(format('{:,}', quantity), '—') AS quantity_text,
       coalesce(format('{:,.1f}', profit), '—') AS profit_text
FROM (
    SELECT grouping(stockitemid) = 1 AS is_total, stockitemid, sum(extendedprice)::DOUBLE AS revenue,
           sum(quantity)::BIGINT AS quantity, sum(lineprofit)::DOUBLE AS profit
    FROM lines GROUP BY ROLLUP (stockitemid)
)
