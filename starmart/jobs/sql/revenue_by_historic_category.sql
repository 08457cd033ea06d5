WITH records AS (
    SELECT id AS customerid, run_at, attributes[2] AS category
    FROM sightings WHERE dimension = 'dimcustomer'
),
categorised AS (
    SELECT invoiceid, year(invoicedate)::INT AS year,
           if(min(run_at) > invoicedate, first(category ORDER BY run_at),
              last(category ORDER BY run_at) FILTER (run_at <= invoicedate)) AS category_then,
           last(category ORDER BY run_at) AS category_now
    FROM headers JOIN records USING (customerid)
    WHERE invoicedate IS NOT NULL GROUP BY invoiceid, invoicedate
)
SELECT year, category_then, category_now, count(*) AS lines,
       coalesce(sum(extendedprice), 0)::DECIMAL(20, 2) AS revenue
FROM lines JOIN categorised USING (invoiceid) GROUP BY ALL
