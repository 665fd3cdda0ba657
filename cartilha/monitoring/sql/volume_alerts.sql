WITH arrivals AS (
    SELECT date_trunc('hour', recebido_em) AS hour_start, count(*) AS arrived
    FROM ${streaming.timed_events}
    GROUP BY ALL
), span AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM arrivals
), hourly AS (
    SELECT hour_start, coalesce(arrived, 0) AS received FROM span LEFT JOIN arrivals USING (hour_start)
), compared AS (
    SELECT *, (
        SELECT avg(earlier.received) FROM hourly earlier
        WHERE date_diff('hour', earlier.hour_start, h.hour_start) IN (168, 336, 504)
    ) AS expected
    FROM hourly h
)
SELECT *, CASE
    WHEN expected >= 5 AND received < expected / 4 THEN 'drop'
    WHEN expected >= 5 AND received > expected * 4 THEN 'surge'
    ELSE 'none'
END AS alert
FROM compared
