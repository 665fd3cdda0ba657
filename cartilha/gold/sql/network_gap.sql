SELECT sigla_uf, ano, count(*) AS students,
    avg(points) FILTER (network = 'municipal') AS rate_municipal,
    avg(points) FILTER (network = 'estadual') AS rate_estadual,
    avg(points) FILTER (network = 'privada') AS rate_privada,
    count(*) FILTER (network IS NULL OR network NOT IN ('municipal', 'estadual', 'privada')) AS unclassified,
    rate_privada - avg(points) FILTER (network IN ('municipal', 'estadual')) AS private_gap
FROM (SELECT *, lower(trim(rede, ' ')) AS network, 100 * is_literate::INTEGER AS points FROM ${gold.placed_students})
WHERE sigla_uf IS NOT NULL
GROUP BY sigla_uf, ano
