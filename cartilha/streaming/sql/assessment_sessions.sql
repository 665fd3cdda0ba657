WITH distinct_events AS (
    SELECT DISTINCT * EXCLUDE (recebido_em) FROM ${streaming.timed_events}
    WHERE event_time IS NOT NULL AND id_municipio IS NOT NULL
), pauses AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY id_municipio ORDER BY event_time) + INTERVAL 30 MINUTES
        AS after_pause
    FROM distinct_events
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id_municipio ORDER BY event_time) AS sitting FROM pauses
)
SELECT id_municipio, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS event_count,
    count(*) FILTER (proficiencia >= 743) AS literate, avg(proficiencia) AS mean_score
FROM numbered
GROUP BY id_municipio, sitting
