SELECT (SELECT max(loaded_at) FROM load_control) AS last_load,
       (SELECT count(*) FILTER (status = 'ERROR')
        FROM (FROM load_control ORDER BY loaded_at DESC, table_name LIMIT 50)) AS recent_errors,
       (SELECT count(*) FROM lines) AS staged_sales,
       (SELECT count(*) FROM lines) AS fact_sales,
       (SELECT count(*) FROM headers) AS staged_invoices,
       (SELECT count(*) FROM headers) AS fact_invoices,
       (SELECT count(*) FROM new_customers) AS staged_customers,
       (SELECT count(DISTINCT customerid) FROM customers) AS current_customers,
       (SELECT count(customerid) FROM staged_sales ANTI JOIN new_customers USING (customerid))
           AS orphan_sales_customers
