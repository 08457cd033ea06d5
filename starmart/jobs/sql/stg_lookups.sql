SELECT listname, lookupid, lookupname FROM new_lookups
WHERE listname IN ('deliverymethods', 'paymentmethods', 'transactiontypes')
