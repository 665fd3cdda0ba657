WITH ranked AS (
    SELECT id_municipio, ano, sigla_uf, students, rate,
        rank() OVER (PARTITION BY ano ORDER BY rate DESC) AS national_rank,
        rank() OVER (PARTITION BY ano, sigla_uf ORDER BY rate DESC) AS state_rank
    FROM ${gold.municipality_indicator}
    WHERE sigla_uf IS NOT NULL AND students >= 10
)
SELECT r.*, earlier.state_rank - r.state_rank AS places_gained
FROM ranked r
LEFT JOIN ranked earlier ON earlier.id_municipio = r.id_municipio AND earlier.ano = r.ano - 1
