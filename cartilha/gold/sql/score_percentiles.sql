SELECT id_municipio, ano, count(*) AS students,
    quantile_cont(proficiencia, 0.1) AS p10, quantile_cont(proficiencia, 0.25) AS p25,
    quantile_cont(proficiencia, 0.5) AS p50, quantile_cont(proficiencia, 0.75) AS p75,
    quantile_cont(proficiencia, 0.9) AS p90, p90 - p10 AS spread
FROM ${silver.students}
WHERE id_municipio IS NOT NULL
GROUP BY id_municipio, ano
