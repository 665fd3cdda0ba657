SELECT t.id_municipio, t.rede, ano_meta, base_year, target, coalesce(n.students, 0) AS students,
    rate, rate - target AS gap, rate >= target AS met
FROM ${silver.targets_in_force} t
LEFT JOIN ${gold.network_indicator} n ON n.id_municipio = t.id_municipio AND n.rede = t.rede AND n.ano = ano_meta
WHERE abrangencia = 'municipio'
