WITH trends AS (
    SELECT id_municipio, rede, count(*) AS years_observed, covar_pop(rate, ano) / var_pop(ano) AS slope,
        least(100, greatest(0, avg(rate) + slope * (2030 - avg(ano)))) AS projected_rate
    FROM ${gold.network_indicator}
    GROUP BY id_municipio, rede
    HAVING count(*) >= 3
)
SELECT trends.*, target, projected_rate - target AS gap
FROM trends
LEFT JOIN (SELECT * FROM ${silver.targets_in_force} WHERE ano_meta = 2030) USING (id_municipio, rede)
