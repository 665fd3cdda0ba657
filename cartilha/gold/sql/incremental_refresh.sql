WITH students AS (
    SELECT *, false AS refreshed FROM ${silver.students}
    UNION ALL BY NAME
    SELECT *, true AS refreshed FROM ${silver.students_with_stream}
), counts AS (
    SELECT id_municipio, ano,
        count(*) FILTER (NOT refreshed) AS students_before,
        count(*) FILTER (NOT refreshed AND atingiu_ponto_corte) AS literate_before,
        count(*) FILTER (refreshed) AS students_after,
        count(*) FILTER (refreshed AND atingiu_ponto_corte) AS literate_after
    FROM students
    WHERE id_municipio IS NOT NULL
    GROUP BY id_municipio, ano
)
SELECT *, 100 * literate_after / nullif(students_after, 0) AS rate_after,
    CASE WHEN students_before = 0 THEN 'inserted' WHEN students_after = 0 THEN 'deleted' ELSE 'updated' END
        AS merge_action
FROM counts
WHERE students_before <> students_after OR literate_before <> literate_after
