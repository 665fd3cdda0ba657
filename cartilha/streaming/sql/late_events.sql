SELECT event_time::DATE AS event_day, count(*) AS event_count, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 86400) AS on_time, count(*) FILTER (delay > 86400) AS late,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(recebido_em) - epoch_us(event_time)) / 1e6 AS delay FROM ${streaming.timed_events})
GROUP BY event_day
