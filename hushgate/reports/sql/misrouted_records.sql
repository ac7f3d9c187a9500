SELECT source, seq, record_key, parts[CASE source WHEN 'message' THEN 3 ELSE 1 END] AS expected_key,
       CASE WHEN record_key IS NULL THEN 'missing' ELSE 'wrong' END AS problem
FROM records WHERE len(parts) >= fields AND record_key IS DISTINCT FROM expected_key
