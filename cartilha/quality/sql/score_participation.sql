WITH counts AS (
    SELECT id_municipio, ano, count(DISTINCT id_aluno) AS listed,
        count(DISTINCT id_aluno) FILTER (proficiencia IS NOT NULL) AS scored
    FROM ${silver.typed_results}
    WHERE origin = 'batch' AND id_aluno IS NOT NULL AND ano IS NOT NULL AND id_municipio IS NOT NULL
    GROUP BY id_municipio, ano
)
SELECT *, 100 * scored / listed AS participation,
    100 * sum(scored) OVER (PARTITION BY ano) / sum(listed) OVER (PARTITION BY ano) AS national_participation
FROM counts
