SELECT id_aluno, ano, count(DISTINCT (id_municipio, proficiencia, peso_aluno)) AS results,
    count(DISTINCT id_municipio) AS municipalities,
    min(proficiencia) AS lowest_score, max(proficiencia) AS highest_score,
    lowest_score < 743 AND highest_score >= 743 AS verdict_differs, count(DISTINCT origin) = 2 AS in_both_sources
FROM ${silver.typed_results}
WHERE id_aluno IS NOT NULL AND ano IS NOT NULL AND proficiencia IS NOT NULL
GROUP BY id_aluno, ano
HAVING results > 1
