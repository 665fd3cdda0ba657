WITH measurements AS (
    SELECT id_aluno, ano, id_municipio, proficiencia, peso_aluno FROM ${silver.typed_results}
    UNION ALL
    SELECT id_aluno, ano, id_municipio, proficiencia, CASE WHEN isfinite(peso_aluno) THEN peso_aluno END
    FROM ${streaming.event_ingest}
), best AS (
    SELECT * FROM measurements
    WHERE id_aluno IS NOT NULL AND ano IS NOT NULL AND isfinite(proficiencia)
    QUALIFY row_number() OVER (
        PARTITION BY id_aluno, ano ORDER BY peso_aluno DESC NULLS LAST, proficiencia DESC, id_municipio NULLS LAST
    ) = 1
)
SELECT id_municipio, ano, nome AS nome_municipio, sigla_uf, count(*) AS students,
    count(*) FILTER (proficiencia >= 743) AS literate, 100 * literate / students AS rate
FROM best
LEFT JOIN diretorio_municipio USING (id_municipio)
WHERE id_municipio IS NOT NULL
GROUP BY id_municipio, ano, nome, sigla_uf
