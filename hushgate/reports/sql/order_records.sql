SELECT source, seq, order_time,
       row_number() OVER (ORDER BY order_time, list_position(['block', 'word', 'message'], source),
                                   topic_partition, seq) AS replay_rank
FROM (SELECT *, max(sent_at) OVER (PARTITION BY source, topic_partition ORDER BY seq) AS order_time FROM records)
