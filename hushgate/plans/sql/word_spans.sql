SELECT entry, from_seq, to_seq,
       (SELECT count(*) FROM hits
        WHERE hits.entry = spans.entry AND from_seq <= seq AND (to_seq IS NULL OR seq < to_seq)) AS masked_messages
FROM spans WHERE source = 'word'
