-- A complete, freshly loaded warehouse can have findings in only three families.
WITH families(family, findings) AS (
    SELECT 'reconciliation', count(*) FROM member_counts WHERE staged <> gold_current
    UNION ALL SELECT 'unmapped_keys', sum(unmapped)::BIGINT FROM unmapped_ids
    UNION ALL SELECT 'load_status', count(*) FROM load_control WHERE status = 'ERROR'
    UNION ALL
    SELECT unnest(['layer_counts', 'orphan_keys', 'duplicate_current', 'null_percent',
                   'date_coverage']), 0
)
SELECT *, if(findings > 0, 'FAIL', 'PASS') AS status, (max(findings) OVER () > 0)::INT AS exit_code
FROM families
