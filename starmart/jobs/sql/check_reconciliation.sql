SELECT *, if(staged <> gold_current, 'FAIL', 'PASS') AS strict_status,
       if(staged > 0 AND abs(staged - gold_current) * 100 > staged, 'WARN', 'PASS') AS tolerant_status
FROM member_counts
