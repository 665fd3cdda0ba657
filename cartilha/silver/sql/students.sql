SELECT * EXCLUDE (origin, score_text), proficiencia >= 743 AS atingiu_ponto_corte
FROM ${silver.typed_results}
WHERE origin = 'batch' AND id_aluno IS NOT NULL AND ano IS NOT NULL AND proficiencia IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_aluno, ano
    ORDER BY peso_aluno DESC NULLS LAST, proficiencia DESC,
        id_municipio NULLS LAST, rede NULLS LAST, id_escola NULLS LAST
) = 1
