SELECT year(invoicedate)::INT AS year, month(invoicedate)::INT AS month, stockitemid,
       count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(extendedprice), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(lineprofit), 0)::DECIMAL(20, 2) AS profit,
       CASE WHEN max(greatest(l.arrived_at, h.arrived_at)) < TIMESTAMP '2024-07-15' THEN 'kept'
            WHEN min(greatest(l.arrived_at, h.arrived_at)) < TIMESTAMP '2024-07-15' THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM lines l JOIN headers h USING (invoiceid)
WHERE invoicedate IS NOT NULL
GROUP BY ALL
