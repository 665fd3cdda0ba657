WITH ordered AS (
    SELECT id_municipio, ano, sigla_uf, below_cutoff, row_number() OVER by_need AS priority,
        100 * sum(below_cutoff) OVER by_need / sum(below_cutoff) OVER (PARTITION BY sigla_uf, ano) AS cumulative_share
    FROM (SELECT *, students - literate AS below_cutoff FROM ${gold.municipality_indicator})
    WHERE sigla_uf IS NOT NULL AND below_cutoff > 0
    WINDOW by_need AS (PARTITION BY sigla_uf, ano ORDER BY below_cutoff DESC, id_municipio)
)
SELECT * FROM ordered
QUALIFY priority <= min(priority) FILTER (cumulative_share >= 50) OVER (PARTITION BY sigla_uf, ano)
