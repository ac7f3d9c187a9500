SELECT seq, record_key, record_value FROM filtered
WHERE coalesce(seq < (SELECT min(seq) FROM records WHERE is_malformed), true)
