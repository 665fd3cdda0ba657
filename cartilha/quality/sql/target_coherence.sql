WITH targets AS ${silver.targets_in_force},
sizes AS (
    SELECT id_municipio, sigla_uf, rede, count(*) AS students
    FROM ${gold.placed_students}
    GROUP BY id_municipio, sigla_uf, rede, ano
    QUALIFY ano = max(ano) OVER (PARTITION BY id_municipio, rede)
), towns AS (
    SELECT sizes.*, ano_meta, least(greatest(target, 0), 100) AS town_target
    FROM sizes
    JOIN targets USING (id_municipio, rede)
)
SELECT sigla_uf, rede, ano_meta, target, count(students) AS municipalities,
    sum(students * town_target) / sum(students) AS implied_target, implied_target - target AS gap
FROM targets
LEFT JOIN towns USING (sigla_uf, rede, ano_meta)
WHERE abrangencia = 'uf'
GROUP BY sigla_uf, rede, ano_meta, target
