SELECT year, month, count(DISTINCT invoiceid) AS invoices,
       count(*) - count(invoicelineid) AS without_lines,
       coalesce(sum(extendedprice), 0)::DECIMAL(20, 2) AS invoiced,
       coalesce(sum(extendedprice) FILTER (personid IS NULL), 0)::DECIMAL(20, 2)
           AS lost_to_salesperson,
       coalesce(sum(extendedprice) FILTER (personid IS NOT NULL AND p.stockitemid IS NULL), 0)
           ::DECIMAL(20, 2) AS lost_to_product,
       coalesce(sum(extendedprice) FILTER (personid IS NOT NULL AND p.stockitemid IS NOT NULL), 0)
           ::DECIMAL(20, 2) AS revenue
FROM invoice_star LEFT JOIN lines USING (invoiceid) LEFT JOIN new_items p USING (stockitemid)
GROUP BY year, month
