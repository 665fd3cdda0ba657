WITH steps AS (
    SELECT *, coalesce(lag(ano) OVER history = ano - 1 AND rate < lag(rate) OVER history, false) AS fell
    FROM ${gold.municipality_indicator}
    WINDOW history AS (PARTITION BY id_municipio ORDER BY ano)
), runs AS (
    SELECT *, max(ano) FILTER (NOT fell) OVER (PARTITION BY id_municipio ORDER BY ano) AS start_year FROM steps
)
SELECT id_municipio, start_year, max(ano) AS end_year, end_year - start_year AS falls,
    arg_min(rate, ano) AS start_rate, arg_max(rate, ano) AS end_rate
FROM runs
GROUP BY id_municipio, start_year
HAVING falls >= 2
