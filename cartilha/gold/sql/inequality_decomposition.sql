WITH means AS (
    SELECT ano, score,
        avg(score) OVER (PARTITION BY ano) AS nation,
        avg(score) OVER (PARTITION BY ano, nome_regiao) AS region,
        avg(score) OVER (PARTITION BY ano, nome_regiao, sigla_uf) AS state,
        avg(score) OVER (PARTITION BY ano, id_municipio) AS municipality
    FROM ${gold.placed_students}
    WHERE nome_regiao IS NOT NULL AND sigla_uf IS NOT NULL
)
SELECT ano, count(*) AS students, avg((score - nation) ^ 2) AS total_variance,
    avg((region - nation) ^ 2) AS between_regions, avg((state - region) ^ 2) AS between_states,
    avg((municipality - state) ^ 2) AS between_municipalities,
    avg((score - municipality) ^ 2) AS within_municipalities
FROM means
GROUP BY ano
