WITH judged AS (
    SELECT *, CASE
        WHEN id_aluno IS NULL OR ano IS NULL THEN 'missing_key'
        WHEN score_text IS NULL OR trim(score_text, ' ') = '' THEN 'missing_score'
        WHEN proficiencia IS NULL THEN 'invalid_score'
        WHEN row_number() OVER (
            PARTITION BY id_aluno, ano, proficiencia IS NULL
            ORDER BY peso_aluno DESC NULLS LAST, proficiencia DESC,
                id_municipio NULLS LAST, rede NULLS LAST, id_escola NULLS LAST, score_text
        ) > 1 THEN 'duplicate'
    END AS reason
    FROM ${silver.typed_results}
    WHERE origin = 'batch'
)
SELECT id_aluno, ano, id_municipio, id_escola, rede, score_text AS proficiencia, peso_aluno, reason
FROM judged
WHERE reason IS NOT NULL
