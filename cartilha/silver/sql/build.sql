SELECT 'uf' AS table_name, (SELECT count(*) FROM uf) AS bronze_rows, count(*) AS silver_rows FROM ${silver.states}
UNION ALL
SELECT 'municipio', (SELECT count(*) FROM municipio), count(*) FROM ${silver.municipalities}
UNION ALL
SELECT 'alunos', (SELECT count(*) FROM alunos), count(*) FROM ${silver.students}
UNION ALL
SELECT 'metas',
    (SELECT count(*) FROM meta_brasil) + (SELECT count(*) FROM meta_uf) + (SELECT count(*) FROM meta_municipio),
    count(*)
FROM ${silver.targets}
