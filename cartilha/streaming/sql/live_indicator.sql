SELECT sigla_uf, ano, count(*) AS students, count(*) FILTER (proficiencia >= 743) AS literate,
    100 * literate / students AS rate, avg(proficiencia) AS mean_score
FROM ${streaming.streamed_students}
LEFT JOIN diretorio_municipio USING (id_municipio)
GROUP BY sigla_uf, ano
