WITH published AS (
    SELECT id_municipio, ano, rede, max(taxa_alfabetizacao) AS published_rate
    FROM municipio
    WHERE serie = 2 AND isfinite(taxa_alfabetizacao)
        AND id_municipio IS NOT NULL AND ano IS NOT NULL AND rede IS NOT NULL
    GROUP BY ALL
)
SELECT id_municipio, ano, rede, coalesce(students, 0) AS students, rate AS computed_rate, published_rate,
    rate - published_rate AS difference,
    CASE
        WHEN rate IS NULL THEN 'only_published'
        WHEN published_rate IS NULL THEN 'only_computed'
        WHEN abs(difference) <= 5 THEN 'close'
        ELSE 'differs'
    END AS status
FROM ${gold.network_indicator}
FULL JOIN published USING (id_municipio, ano, rede)
