WITH known AS (
    SELECT id_aluno, ano, id_municipio, rede, proficiencia, peso_aluno, NULL::TIMESTAMP AS valid_from
    FROM ${silver.typed_results} WHERE origin = 'batch'
    UNION ALL
    SELECT id_aluno, ano, id_municipio, rede, proficiencia, peso_aluno, recebido_em FROM ${streaming.timed_events}
), ranked AS (
    SELECT DISTINCT *, dense_rank() OVER (
        PARTITION BY id_aluno, ano
        ORDER BY peso_aluno DESC NULLS LAST, proficiencia DESC, id_municipio NULLS LAST, rede NULLS LAST
    ) AS place
    FROM known
    WHERE id_aluno IS NOT NULL AND ano IS NOT NULL AND proficiencia IS NOT NULL
), best_so_far AS (
    SELECT * FROM ranked
    QUALIFY place = min(place) OVER (PARTITION BY id_aluno, ano ORDER BY valid_from NULLS FIRST)
        AND row_number() OVER (PARTITION BY id_aluno, ano, place ORDER BY valid_from NULLS FIRST) = 1
)
SELECT id_aluno, ano, (row_number() OVER in_order)::INTEGER AS version, id_municipio, rede, proficiencia, peso_aluno,
    proficiencia >= 743 AS atingiu_ponto_corte, valid_from, lead(valid_from) OVER in_order AS valid_to
FROM best_so_far
WINDOW in_order AS (PARTITION BY id_aluno, ano ORDER BY valid_from NULLS FIRST)
