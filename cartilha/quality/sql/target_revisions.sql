WITH issues AS (
    SELECT id_municipio, rede, ano_meta, ano, max(meta_percentual) AS target,
        count(DISTINCT meta_percentual) AS stated_values
    FROM ${silver.targets}
    WHERE id_municipio IS NOT NULL AND rede IS NOT NULL AND ano IS NOT NULL AND meta_percentual IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(ano) OVER history AS previous_base_year, lag(target) OVER history AS previous_target,
    target - previous_target AS revision
FROM issues
WINDOW history AS (PARTITION BY id_municipio, rede, ano_meta ORDER BY ano)
QUALIFY stated_values > 1 OR revision <> 0
