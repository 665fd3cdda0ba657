SELECT id_municipio, ano, nome AS nome_municipio, sigla_uf, nome_regiao,
    count(*) AS students, count(*) FILTER (is_literate) AS literate, 100 * literate / students AS rate,
    avg(score) AS mean_score
FROM ${gold.placed_students}
WHERE id_municipio IS NOT NULL
GROUP BY id_municipio, ano, nome, sigla_uf, nome_regiao
