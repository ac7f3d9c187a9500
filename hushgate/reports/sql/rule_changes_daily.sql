SELECT *, CAST(sum(added - removed) OVER (PARTITION BY source ORDER BY sent_day) AS BIGINT) AS list_size
FROM (SELECT source, sent_day, count(*) FILTER (is_listed AND NOT was_listed) AS added,
             count(*) FILTER (was_listed AND NOT is_listed) AS removed,
             count(*) FILTER (is_listed = was_listed) AS ineffective
      FROM rule_events GROUP BY source, sent_day)
