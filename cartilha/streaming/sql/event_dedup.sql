SELECT * EXCLUDE (recebido_em, event_time), count(*) AS deliveries, min(recebido_em) AS first_received
FROM ${streaming.timed_events}
WHERE id_aluno IS NOT NULL
GROUP BY ALL
