WITH downloads AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN isfinite(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao,
        CASE WHEN isfinite(media_portugues) THEN media_portugues END AS media_portugues,
        CASE WHEN isfinite(percentual_participacao) THEN percentual_participacao END AS percentual_participacao
    )
    FROM (SELECT *, false AS is_new FROM municipio UNION ALL BY NAME SELECT *, true AS is_new FROM municipio_recarga)
), marked AS (
    SELECT *, {'rede': rede, 'serie': serie} AS key,
        coalesce(id_municipio IN (SELECT id_municipio FROM diretorio_municipio), false) AS is_listed
    FROM downloads
)
SELECT id_municipio, ano,
    count(*) FILTER (is_new) - count(DISTINCT key) FILTER (is_new) AS duplicates,
    count(*) FILTER (is_new AND (
        id_municipio IS NULL OR ano IS NULL OR rede IS NULL OR serie IS NULL OR taxa_alfabetizacao IS NULL
    )) AS missing_values,
    count(*) FILTER (is_new AND NOT is_listed) AS orphans,
    count(DISTINCT key) - count(DISTINCT key) FILTER (is_new) AS lost_keys,
    duplicates + missing_values + orphans + lost_keys = 0 AS released,
    if(released, count(*) FILTER (is_new), count(*) FILTER (NOT is_new)) AS live_rows,
    if(released, avg(taxa_alfabetizacao) FILTER (is_new), avg(taxa_alfabetizacao) FILTER (NOT is_new)) AS mean_rate
FROM marked
GROUP BY id_municipio, ano
