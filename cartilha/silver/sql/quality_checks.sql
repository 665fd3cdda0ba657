SELECT *, violations = 0 AS passed
FROM (
    SELECT 'states_unmatched' AS check_name, count(*) AS violations FROM ${silver.states} WHERE nome_uf IS NULL
    UNION ALL
    SELECT 'municipalities_unmatched', count(*) FROM ${silver.municipalities} WHERE nome_municipio IS NULL
    UNION ALL
    SELECT 'students_orphaned', count(*) FROM ${silver.students} s ANTI JOIN diretorio_municipio USING (id_municipio)
    UNION ALL
    SELECT 'targets_duplicated', count(*) - count(DISTINCT (abrangencia, sigla_uf, id_municipio, ano_meta))
    FROM ${silver.targets}
)
