SELECT t.id_municipio, t.rede, ano_meta, target, count(*) AS students,
    100 * count(*) FILTER (proficiencia >= 743) / students AS rate, target - rate AS shortfall
FROM ${silver.targets_in_force} t
JOIN ${streaming.streamed_students} s ON s.id_municipio = t.id_municipio AND s.rede = t.rede AND s.ano = ano_meta
GROUP BY t.id_municipio, t.rede, ano_meta, target
HAVING students >= 10 AND rate < target
