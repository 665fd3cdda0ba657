SELECT id_municipio, ano, students, rate,
    lag(ano) OVER history AS previous_year,
    rate - lag(rate) OVER history AS rate_change,
    rate_change / (ano - previous_year) AS yearly_change,
    rate - first_value(rate) OVER history AS change_since_first
FROM ${gold.municipality_indicator}
WINDOW history AS (PARTITION BY id_municipio ORDER BY ano)
