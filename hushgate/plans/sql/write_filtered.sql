SELECT seq, record_key, record_value FROM filtered
