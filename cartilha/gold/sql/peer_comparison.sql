SELECT id_municipio, ano, sigla_uf, students, rate, count(students) OVER around AS peers,
    100 * sum(literate) OVER around / sum(students) OVER around AS peer_rate, rate - peer_rate AS gap
FROM ${gold.municipality_indicator}
WHERE sigla_uf IS NOT NULL
WINDOW around AS (
    PARTITION BY sigla_uf, ano ORDER BY students, id_municipio
    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
)
