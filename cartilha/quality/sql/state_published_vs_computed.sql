WITH computed AS (
    SELECT sigla_uf, ano, rede, count(*) AS students, 100 * count(*) FILTER (is_literate) / count(*) AS computed_rate
    FROM ${gold.placed_students}
    GROUP BY ALL
), published AS (
    SELECT sigla_uf, ano, rede, max(taxa_alfabetizacao) AS published_rate
    FROM uf
    WHERE serie = 2 AND isfinite(taxa_alfabetizacao)
    GROUP BY ALL
)
SELECT sigla_uf, ano, rede, coalesce(students, 0) AS students, computed_rate, published_rate,
    computed_rate - published_rate AS difference,
    CASE WHEN computed_rate IS NULL THEN 'only_published' WHEN published_rate IS NULL THEN 'only_computed'
        WHEN abs(difference) <= 5 THEN 'close' ELSE 'differs' END AS status
FROM computed
FULL JOIN published USING (sigla_uf, ano, rede)
WHERE sigla_uf IS NOT NULL AND ano IS NOT NULL AND rede IS NOT NULL
