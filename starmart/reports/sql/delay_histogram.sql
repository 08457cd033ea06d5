WITH bins AS (
    SELECT least_delay, span, unnest(range(1, if(span = 0, 2, 41))) AS bin
    FROM (
        SELECT min(paymentdelay_days) AS least_delay, max(paymentdelay_days) - least_delay AS span
        FROM invoice_star HAVING count(*) > 0
    )
)
SELECT bin::INT AS bin, least_delay + (bin - 1) * span / 40 AS lo,
       least_delay + bin * span / 40 AS hi,
       (SELECT count(*) FROM invoice_star
        WHERE (paymentdelay_days - least_delay) * 40 >= (bin - 1) * span
          AND ((paymentdelay_days - least_delay) * 40 < bin * span OR bin = 40 OR span = 0))
           AS invoices
FROM bins
