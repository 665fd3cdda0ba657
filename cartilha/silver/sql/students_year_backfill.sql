WITH stored AS (
    SELECT *, 'batch' AS origin FROM ${silver.students} WHERE ano <> 2025
    UNION ALL
    SELECT * FROM ${silver.students_with_stream} WHERE ano = 2025
)
SELECT ano, count(*) AS students, count(*) FILTER (atingiu_ponto_corte) AS literate,
    count(*) FILTER (origin = 'stream') AS from_stream, avg(proficiencia) AS mean_score, ano = 2025 AS rebuilt
FROM stored
GROUP BY ano
