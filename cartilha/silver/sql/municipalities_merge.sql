WITH downloads AS (
    SELECT download, id_municipio, ano, rede, serie,
        CASE WHEN isfinite(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS rate,
        CASE WHEN isfinite(media_portugues) THEN media_portugues END AS score,
        CASE WHEN isfinite(percentual_participacao) THEN percentual_participacao END AS participation
    FROM (SELECT *, 1 AS download FROM municipio UNION ALL BY NAME SELECT *, 2 AS download FROM municipio_recarga)
), reduced AS (
    SELECT * FROM downloads
    QUALIFY row_number() OVER (
        PARTITION BY download, id_municipio, ano, rede, serie
        ORDER BY rate DESC NULLS LAST, score DESC NULLS LAST, participation DESC NULLS LAST
    ) = 1
), merged AS (
    SELECT *, CASE
        WHEN download = 1 THEN 'deleted'
        WHEN lag(download) OVER same_key IS NULL THEN 'inserted'
        WHEN rate IS DISTINCT FROM lag(rate) OVER same_key THEN 'updated'
        WHEN score IS DISTINCT FROM lag(score) OVER same_key THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
    FROM reduced
    WINDOW same_key AS (PARTITION BY id_municipio, ano, rede, serie ORDER BY download)
    QUALIFY lead(download) OVER same_key IS NULL
)
SELECT id_municipio, ano, rede, serie, rate AS taxa_alfabetizacao, score AS media_portugues,
    participation AS percentual_participacao, nome AS nome_municipio, sigla_uf, merge_action
FROM merged
LEFT JOIN diretorio_municipio USING (id_municipio)
