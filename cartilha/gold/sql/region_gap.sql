WITH regions AS (
    SELECT nome_regiao, ano, count(*) AS municipalities, sum(m.students)::BIGINT AS students,
        100 * sum(m.literate) / sum(m.students) AS rate, min(m.rate) AS lowest, max(m.rate) AS highest
    FROM ${gold.municipality_indicator} m
    WHERE nome_regiao IS NOT NULL
    GROUP BY nome_regiao, ano
)
SELECT *, highest - lowest AS spread, max(rate) OVER (PARTITION BY ano) - rate AS gap_to_best FROM regions
