SELECT m.* EXCLUDE (sigla_uf), d.nome AS nome_municipio, d.sigla_uf, d.nome_uf, d.nome_regiao
FROM municipio m
LEFT JOIN diretorio_municipio d ON d.id_municipio = m.id_municipio
QUALIFY row_number() OVER (
    PARTITION BY m.id_municipio, ano, rede, serie
    ORDER BY CASE WHEN isfinite(taxa_alfabetizacao) THEN taxa_alfabetizacao END DESC NULLS LAST,
        CASE WHEN isfinite(media_portugues) THEN media_portugues END DESC NULLS LAST,
        taxa_alfabetizacao NULLS LAST, media_portugues NULLS LAST
) = 1
