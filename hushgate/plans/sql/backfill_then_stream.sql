SELECT seq, record_key, record_value, CASE WHEN seq <= (SELECT cut FROM cut) THEN 'backfill' ELSE 'live' END AS phase
FROM filtered
