SELECT source, seq, record_key, record_value, CAST(len(parts) AS INTEGER) AS fields_found,
       format('expected {} fields ({}), found {}', fields,
              CASE source WHEN 'message' THEN 'message_id|sender|receiver|text'
                          WHEN 'block' THEN 'blocker|blocked_user|action'
                          ELSE 'word|action' END,
              len(parts)) AS reason
FROM records WHERE is_malformed
