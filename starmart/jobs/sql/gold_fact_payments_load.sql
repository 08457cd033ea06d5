WITH types AS (
    SELECT row_number() OVER (ORDER BY lookupid) AS surrogate, lookupid AS id, lookupname
    FROM new_lookups WHERE listname = 'transactiontypes'
)
SELECT customertransactionid, invoiceid, strftime(transactiondate, '%Y%m%d')::INT AS datekey,
       c.surrogate AS customerkey, m.surrogate AS paymentmethodkey,
       y.surrogate AS transactiontypekey, c.id AS customerid, m.id AS paymentmethodid,
       y.id AS transactiontypeid, m.attributes[1] AS payment_method,
       lookupname AS transaction_type, transactionamount AS amount
FROM new_transactions t
LEFT JOIN open_members c ON c.dimension = 'dimcustomer' AND c.id = t.customerid
LEFT JOIN versions m ON m.dimension = 'dimpaymentmethod' AND m.date_to IS NULL
                    AND m.id = t.paymentmethodid
LEFT JOIN types y ON y.id = t.transactiontypeid
