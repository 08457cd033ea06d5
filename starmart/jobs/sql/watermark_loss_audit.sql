WITH loads AS (
    SELECT *, greatest(
        DATE '1900-01-01', (SELECT max(invoicedate) FROM headers WHERE arrived_at <= previous_at)
    ) AS watermark
    FROM (
        SELECT extracted_at AS run_at, max(extracted_at) OVER () AS last_at,
               coalesce(lag(extracted_at) OVER (ORDER BY extracted_at), '-infinity') AS previous_at
        FROM customers GROUP BY extracted_at
    )
),
fates AS (
    SELECT invoiceid, invoicedate, run_at, watermark, last_at,
           CASE WHEN invoicedate IS NULL THEN 'undated' WHEN invoicedate = watermark THEN 'same_day'
                WHEN invoicedate < watermark THEN 'back_dated' ELSE 'late_lines' END AS reason
    FROM headers JOIN loads ON arrived_at > previous_at AND arrived_at <= run_at
)
SELECT f.invoiceid, invoicedate, run_at, watermark, reason, count(invoicelineid) AS lines_lost,
       coalesce(sum(extendedprice), 0)::DECIMAL(20, 2) AS revenue_lost
FROM fates f
LEFT JOIN lines l ON l.invoiceid = f.invoiceid AND arrived_at <= last_at
                 AND arrived_at > if(reason = 'late_lines', run_at, '-infinity')
GROUP BY f.invoiceid, invoicedate, run_at, watermark, reason
HAVING reason <> 'late_lines' OR lines_lost > 0
