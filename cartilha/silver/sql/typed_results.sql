-- Every historical and streamed result, with score and weight as finite numbers or null.
WITH results AS (
    SELECT id_aluno, ano, id_municipio, id_escola, rede,
        CASE WHEN regexp_full_match(proficiencia, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim(proficiencia) AS DOUBLE) END AS proficiencia,
        peso_aluno, 'batch' AS origin, proficiencia AS score_text
    FROM alunos
    UNION ALL
    SELECT id_aluno, ano, id_municipio, NULL, rede, proficiencia, peso_aluno, 'stream', NULL FROM alunos_streaming
)
SELECT * REPLACE (
    CASE WHEN isfinite(proficiencia) THEN proficiencia END AS proficiencia,
    CASE WHEN isfinite(peso_aluno) THEN peso_aluno END AS peso_aluno
)
FROM results
