WITH distinct_events AS (
    SELECT DISTINCT * EXCLUDE (recebido_em) FROM ${streaming.timed_events}
    WHERE event_time IS NOT NULL AND proficiencia IS NOT NULL
), windowed AS (
    SELECT *, (event_time::DATE - unnest(range(7))::INTEGER)::TIMESTAMP AS window_start FROM distinct_events
)
SELECT nome_regiao, window_start, count(*) AS event_count, count(*) FILTER (proficiencia >= 743) AS literate,
    100 * literate / event_count AS rate
FROM windowed
JOIN diretorio_municipio USING (id_municipio)
WHERE nome_regiao IS NOT NULL
GROUP BY nome_regiao, window_start
