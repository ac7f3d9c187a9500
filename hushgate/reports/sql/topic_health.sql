WITH timed AS (
    SELECT *, max(sent_at) OVER (PARTITION BY source, topic_partition ORDER BY seq) AS clock FROM records
), top_keys AS (
    SELECT source, topic_partition, record_key AS top_key, count(*) AS uses FROM records WHERE record_key IS NOT NULL
    GROUP BY source, topic_partition, record_key
    QUALIFY row_number() OVER (PARTITION BY source, topic_partition ORDER BY uses DESC, record_key) = 1
)
SELECT source, topic_partition, count(*) AS records, count(*) FILTER (is_blank) AS blank,
       count(*) FILTER (is_malformed) AS malformed, count(*) FILTER (record_key IS NULL) AS keyless,
       count(*) FILTER (epoch_us(clock) - epoch_us(sent_at) > 3600000000) AS late,
       top_key, coalesce(uses, 0) AS top_key_records
FROM timed LEFT JOIN top_keys USING (source, topic_partition) GROUP BY source, topic_partition, top_key, uses
