SELECT id_municipio, rede, ano, count(*) AS students, count(*) FILTER (atingiu_ponto_corte) AS literate,
    100 * literate / students AS rate
FROM ${silver.students}
WHERE id_municipio IS NOT NULL AND rede IS NOT NULL
GROUP BY id_municipio, rede, ano
