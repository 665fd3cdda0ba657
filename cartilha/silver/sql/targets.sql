WITH wide AS (
    SELECT 'municipio' AS abrangencia, * FROM meta_municipio
    UNION ALL BY NAME
    SELECT 'uf' AS abrangencia, * FROM meta_uf
    UNION ALL BY NAME
    SELECT 'brasil' AS abrangencia, * FROM meta_brasil
), yearly AS (
    SELECT *, unnest([2024, 2025, 2026, 2027, 2028, 2029, 2030]) AS ano_meta,
        unnest([
            meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026, meta_alfabetizacao_2027,
            meta_alfabetizacao_2028, meta_alfabetizacao_2029, meta_alfabetizacao_2030
        ]) AS target
    FROM wide
)
SELECT DISTINCT abrangencia, sigla_uf, id_municipio, ano, rede,
    CASE WHEN isfinite(taxa_alfabetizacao) THEN taxa_alfabetizacao END AS taxa_alfabetizacao,
    ano_meta, CASE WHEN isfinite(target) THEN target END AS meta_percentual
FROM yearly
