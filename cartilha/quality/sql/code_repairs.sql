WITH listed (column_name, proposed_code) AS (
    SELECT 'id_municipio', id_municipio FROM diretorio_municipio UNION ALL SELECT 'sigla_uf', sigla FROM diretorio_uf
), proposals AS (
    SELECT table_name, column_name, code,
        regexp_replace(upper(trim(code, ' ')), '\.0+$', '') AS proposed_code, row_count
    FROM ${quality.orphan_keys}
)
SELECT * FROM proposals SEMI JOIN listed USING (column_name, proposed_code)
