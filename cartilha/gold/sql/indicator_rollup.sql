SELECT abrangencia, place, ano, count(*) AS students, count(*) FILTER (is_literate) AS literate,
    100 * literate / students AS rate, avg(score) AS mean_score
FROM (
    SELECT *, unnest(['brasil', 'regiao', 'uf', 'municipio']) AS abrangencia,
        unnest([NULL, nome_regiao, sigla_uf, id_municipio]) AS place
    FROM ${gold.placed_students}
)
GROUP BY abrangencia, place, ano
