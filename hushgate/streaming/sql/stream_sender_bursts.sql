SELECT sender, to_timestamp((floor(epoch(sent_at) / 300) - steps_back) * 300) AS window_start,
       count(*) AS messages, count(DISTINCT receiver) AS receivers
FROM (SELECT *, unnest([0, 1]) AS steps_back FROM messages)
GROUP BY sender, window_start HAVING receivers >= 10
