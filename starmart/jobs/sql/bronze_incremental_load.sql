WITH loads AS (
    SELECT run_at, greatest(
        DATE '1900-01-01', (SELECT max(invoicedate) FROM headers WHERE arrived_at <= previous_at)
    ) AS watermark
    FROM (
        SELECT extracted_at AS run_at, lag(extracted_at) OVER (ORDER BY extracted_at) AS previous_at
        FROM customers GROUP BY extracted_at
    )
),
batches AS (
    SELECT run_at, invoiceid, invoicedate
    FROM loads LEFT JOIN headers ON arrived_at <= run_at AND invoicedate > watermark
),
counts AS (
    SELECT 'invoices' AS table_name, run_at, max(invoicedate) AS latest, count(invoiceid) AS n
    FROM batches GROUP BY run_at
    UNION ALL
    SELECT 'invoicelines', run_at, NULL, count(invoicelineid)
    FROM batches b LEFT JOIN lines l ON l.invoiceid = b.invoiceid AND arrived_at <= run_at
    GROUP BY run_at
)
SELECT table_name, run_at AS loaded_at, 'incremental' AS strategy, latest AS watermark_date,
       n AS rows_total, n AS rows_inserted, 'SUCCESS' AS status
FROM counts
