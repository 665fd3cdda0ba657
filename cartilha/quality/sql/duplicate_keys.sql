WITH per_key (table_name, copies, variants) AS (
    SELECT 'uf', count(*), count(DISTINCT t) FROM uf t GROUP BY sigla_uf, ano, rede, serie
    UNION ALL
    SELECT 'municipio', count(*), count(DISTINCT t) FROM municipio t GROUP BY id_municipio, ano, rede, serie
    UNION ALL
    SELECT 'meta_brasil', count(*), count(DISTINCT t) FROM meta_brasil t GROUP BY ano, rede
    UNION ALL
    SELECT 'meta_uf', count(*), count(DISTINCT t) FROM meta_uf t GROUP BY sigla_uf, ano, rede
    UNION ALL
    SELECT 'meta_municipio', count(*), count(DISTINCT t) FROM meta_municipio t GROUP BY id_municipio, ano, rede
    UNION ALL
    SELECT 'alunos', count(*), count(DISTINCT t) FROM alunos t GROUP BY id_aluno, ano
    UNION ALL
    SELECT 'diretorio_uf', count(*), count(DISTINCT t) FROM diretorio_uf t GROUP BY sigla
    UNION ALL
    SELECT 'diretorio_municipio', count(*), count(DISTINCT t) FROM diretorio_municipio t GROUP BY id_municipio
    UNION ALL
    SELECT 'alunos_streaming', count(*), count(DISTINCT t) FROM alunos_streaming t GROUP BY id_aluno, ano
)
SELECT table_name, sum(copies)::BIGINT AS row_count, sum(variants)::BIGINT AS distinct_rows,
    count(*) AS distinct_keys, row_count - distinct_keys AS excess_rows,
    count(*) FILTER (variants > 1) AS conflicting_keys, max(copies) AS largest_group
FROM per_key
GROUP BY table_name
