SELECT uf.* EXCLUDE (regiao), d.nome AS nome_uf, d.regiao
FROM uf
LEFT JOIN diretorio_uf d ON d.sigla = uf.sigla_uf
QUALIFY row_number() OVER (
    PARTITION BY sigla_uf, ano, rede, serie
    ORDER BY CASE WHEN isfinite(taxa_alfabetizacao) THEN taxa_alfabetizacao END DESC NULLS LAST,
        CASE WHEN isfinite(media_portugues) THEN media_portugues END DESC NULLS LAST,
        taxa_alfabetizacao NULLS LAST, media_portugues NULLS LAST
) = 1
