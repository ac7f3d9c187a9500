SELECT source, seq, record_key, record_value, topic_partition, sent_at, sent_day FROM records
