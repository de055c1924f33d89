SELECT * EXCLUDE (verdict)
FROM long_rows_with_verdicts
WHERE verdict NOT IN ('saturated', 'empty')
