WITH towns AS (
    SELECT *, students / sum(students) OVER (PARTITION BY sigla_uf, ano) AS part
    FROM ${gold.municipality_indicator}
    WHERE sigla_uf IS NOT NULL
), states AS (
    SELECT sigla_uf, ano, 100 * sum(literate) / sum(students) AS rate FROM towns GROUP BY ALL
), progress AS (
    SELECT now.sigla_uf, now.ano, sum((now.part + earlier.part) / 2 * (now.rate - earlier.rate)) AS points
    FROM towns now
    JOIN towns earlier ON earlier.id_municipio = now.id_municipio AND earlier.ano = now.ano - 1
    GROUP BY ALL
)
SELECT now.sigla_uf, now.ano, now.rate, now.rate - earlier.rate AS rate_change,
    coalesce(points, 0) AS within_municipalities, rate_change - within_municipalities AS from_composition
FROM states now
JOIN states earlier ON earlier.sigla_uf = now.sigla_uf AND earlier.ano = now.ano - 1
LEFT JOIN progress ON progress.sigla_uf = now.sigla_uf AND progress.ano = now.ano
