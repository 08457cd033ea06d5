SELECT *, (row_number() OVER (PARTITION BY filter_name ORDER BY value))::INT AS position
FROM (
    SELECT 'category' AS filter_name, category AS value FROM staged_customers
    UNION SELECT 'territory', salesterritory FROM staged_locations
    UNION SELECT 'delivery_method', lookupname FROM new_lookups WHERE listname = 'deliverymethods'
)
WHERE value IS NOT NULL
UNION ALL
SELECT 'year', year::VARCHAR, (row_number() OVER (ORDER BY year))::INT
FROM (SELECT DISTINCT year(invoicedate) AS year FROM staged_sales WHERE invoicedate IS NOT NULL)
