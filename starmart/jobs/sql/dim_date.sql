SELECT strftime(date, '%Y%m%d')::INT AS datekey, date::DATE AS date, year(date)::INT AS year,
       month(date)::INT AS month, day(date)::INT AS day
FROM (
    SELECT unnest(generate_series(
        make_date(coalesce(year(min(invoicedate)), 2013), 1, 1),
        make_date(coalesce(year(max(invoicedate)), 2016), 12, 31),
        INTERVAL 1 DAY
    )) AS date
    FROM invoices
)
