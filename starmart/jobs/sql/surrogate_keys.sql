SELECT invoicelineid, year(arrived_at)::INT AS batch_year,
       row_number() OVER (ORDER BY year(arrived_at), invoicelineid) AS serial_key
FROM lines
