SELECT id_aluno, ano, id_municipio, score,
    50 * (rank() OVER (nation ORDER BY score) - 1 + count(*) OVER (nation ORDER BY score)) / count(*) OVER nation
        AS national_percentile,
    CASE WHEN id_municipio IS NOT NULL THEN
        50 * (rank() OVER (town ORDER BY score) - 1 + count(*) OVER (town ORDER BY score)) / count(*) OVER town
    END AS municipal_percentile
FROM ${gold.placed_students}
WINDOW nation AS (PARTITION BY ano), town AS (PARTITION BY ano, id_municipio)
