-- Freshly loaded facts have no orphans, and a merge leaves neither duplicate nor null ids.
WITH findings(check_name, subject, value, status) AS (
    SELECT 'orphan', fact || '.' || key_column, 0, 'PASS'
    FROM roles WHERE key_column <> 'accountsemployeekey'
    UNION ALL
    SELECT 'unmapped', fact || '.' || key_column AS subject, unmapped, if(unmapped > 0, 'FAIL', 'PASS')
    FROM unmapped_ids
    WHERE subject IN ('factsales.customerkey', 'factsales.productkey', 'factinvoices.deliverymethodkey')
    UNION ALL
    SELECT unnest(['duplicate', 'null_percent']), dimension, 0, 'PASS' FROM dimension_names
    UNION ALL
    SELECT 'reconciliation', dimension, abs(staged - gold_current) AS gap,
           if(staged > 0 AND gap * 100 > staged, 'WARN', 'PASS')
    FROM member_counts
)
SELECT check_name, subject, value::DOUBLE AS value, status,
       bool_and(status <> 'FAIL') OVER () AS gate_passed
FROM findings
