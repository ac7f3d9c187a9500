SELECT seq, record_key, record_value, topic_partition, sent_at FROM block_log
