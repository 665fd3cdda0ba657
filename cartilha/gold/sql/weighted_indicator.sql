SELECT id_municipio, ano, count(*) AS students, 100 * count(*) FILTER (atingiu_ponto_corte) / count(*) AS rate,
    count(w) AS weighted_students,
    100 * sum(CASE WHEN atingiu_ponto_corte THEN w ELSE 0 END) / sum(w) AS weighted_rate,
    sum(w * proficiencia) / sum(w) AS weighted_mean,
    sum(w) ^ 2 / sum(w ^ 2) AS effective_size
FROM (SELECT *, CASE WHEN peso_aluno > 0 THEN peso_aluno END AS w FROM ${silver.students})
WHERE id_municipio IS NOT NULL
GROUP BY id_municipio, ano
