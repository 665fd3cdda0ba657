SELECT sigla_uf, date_trunc('hour', event_time) AS hour_start, count(*) AS event_count, count(proficiencia) AS scored,
    count(*) FILTER (proficiencia >= 743) AS literate, avg(proficiencia) AS mean_score
FROM ${streaming.timed_events}
LEFT JOIN diretorio_municipio USING (id_municipio)
WHERE event_time IS NOT NULL
GROUP BY sigla_uf, hour_start
