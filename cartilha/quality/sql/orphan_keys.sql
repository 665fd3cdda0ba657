WITH used (table_name, column_name, code) AS (
    SELECT 'alunos', 'id_municipio', id_municipio FROM alunos
    UNION ALL SELECT 'alunos_streaming', 'id_municipio', id_municipio FROM alunos_streaming
    UNION ALL SELECT 'municipio', 'id_municipio', id_municipio FROM municipio
    UNION ALL SELECT 'meta_municipio', 'id_municipio', id_municipio FROM meta_municipio
    UNION ALL SELECT 'uf', 'sigla_uf', sigla_uf FROM uf
    UNION ALL SELECT 'meta_uf', 'sigla_uf', sigla_uf FROM meta_uf
    UNION ALL SELECT 'diretorio_municipio', 'sigla_uf', sigla_uf FROM diretorio_municipio
), listed (column_name, code) AS (
    SELECT 'id_municipio', id_municipio FROM diretorio_municipio UNION ALL SELECT 'sigla_uf', sigla FROM diretorio_uf
)
SELECT table_name, column_name, code, CASE WHEN code IS NULL THEN 'null_key' ELSE 'unknown_key' END AS problem,
    count(*) AS row_count
FROM used
ANTI JOIN listed USING (column_name, code)
GROUP BY ALL
