WITH rates AS (
    SELECT id_municipio,
        max(rate) FILTER (ano = 2022) AS rate_2022, max(rate) FILTER (ano = 2023) AS rate_2023,
        max(rate) FILTER (ano = 2024) AS rate_2024, max(rate) FILTER (ano = 2025) AS rate_2025,
        max(rate) FILTER (ano = 2026) AS rate_2026
    FROM ${gold.network_indicator}
    WHERE rede = 'municipal'
    GROUP BY id_municipio
), published AS (
    SELECT id_municipio, max(taxa_alfabetizacao) AS published_2026
    FROM municipio
    WHERE rede = 'municipal' AND ano = 2026 AND serie = 2 AND isfinite(taxa_alfabetizacao)
    GROUP BY id_municipio
), goals AS (
    SELECT id_municipio, max(target) FILTER (ano_meta = 2026) AS target_2026,
        max(target) FILTER (ano_meta = 2030) AS target_2030
    FROM ${silver.targets_in_force}
    WHERE rede = 'municipal'
    GROUP BY id_municipio
)
SELECT id_municipio, nome AS nome_municipio, sigla_uf, rate_2022, rate_2023, rate_2024, rate_2025, rate_2026,
    published_2026, target_2026, target_2030, rate_2026 >= target_2026 AS met_2026
FROM diretorio_municipio
LEFT JOIN rates USING (id_municipio)
LEFT JOIN published USING (id_municipio)
LEFT JOIN goals USING (id_municipio)
