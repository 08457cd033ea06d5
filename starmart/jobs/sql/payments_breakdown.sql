SELECT year(transactiondate)::INT AS year, m.lookupname AS payment_method,
       t.lookupname AS transaction_type, count(*) AS transactions,
       count(*) - count(finalizationdate) AS open_transactions,
       count(DISTINCT customerid) AS customers,
       coalesce(sum(transactionamount), 0)::DECIMAL(20, 2) AS amount,
       coalesce(sum(outstandingbalance), 0)::DECIMAL(20, 2) AS outstanding
FROM new_transactions
LEFT JOIN new_lookups m ON m.listname = 'paymentmethods' AND m.lookupid = paymentmethodid
LEFT JOIN new_lookups t ON t.listname = 'transactiontypes' AND t.lookupid = transactiontypeid
GROUP BY ALL
