SELECT seq, word AS record_key, word || CASE WHEN active THEN '|ADD' ELSE '|REMOVE' END AS record_value
FROM word_outbox WHERE active IS NOT NULL AND NOT contains(word, '|')
