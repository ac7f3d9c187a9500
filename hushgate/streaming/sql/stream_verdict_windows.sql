SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start, verdict, count(*) AS messages
FROM judged GROUP BY window_start, verdict
