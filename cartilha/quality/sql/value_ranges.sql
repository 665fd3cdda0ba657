WITH checked_values AS (
    SELECT *,
        CASE WHEN column_name <> 'rede' AND regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number,
        CASE column_name WHEN 'proficiencia' THEN 400 WHEN 'peso_aluno' THEN 0.5 ELSE 0 END AS low,
        CASE column_name WHEN 'proficiencia' THEN 950 WHEN 'peso_aluno' THEN 2 ELSE 100 END AS high
    FROM ${quality.cells}
    WHERE table_name IN ('alunos', 'alunos_streaming', 'municipio', 'meta_municipio')
        AND regexp_matches(column_name, 'rede|proficiencia|peso_aluno|alfabetizacao')
)
SELECT table_name, column_name, count(text) AS checked,
    count(*) FILTER (number < low) AS too_low, count(*) FILTER (number > high) AS too_high,
    count(text) FILTER (
        CASE WHEN column_name = 'rede' THEN text NOT IN ('municipal', 'estadual', 'privada') ELSE number IS NULL END
    ) AS invalid,
    too_low + too_high + invalid = 0 AS passed
FROM checked_values
GROUP BY table_name, column_name
