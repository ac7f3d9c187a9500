SELECT source, seq, record_key, record_value FROM records WHERE NOT is_blank
