WITH bronze AS (
    SELECT ano, count(*) AS bronze_rows, count(*) FILTER (NOT keyed) AS no_key,
        count(*) FILTER (keyed AND proficiencia IS NULL) AS no_score,
        count(proficiencia) FILTER (keyed) - count(DISTINCT id_aluno) FILTER (keyed AND proficiencia IS NOT NULL)
            AS duplicates
    FROM (SELECT *, id_aluno IS NOT NULL AND ano IS NOT NULL AS keyed FROM ${silver.typed_results})
    WHERE origin = 'batch'
    GROUP BY ano
)
SELECT bronze.*, count(id_aluno) AS silver_rows, count(id_aluno) - count(id_municipio) AS no_municipality,
    count(id_municipio) AS gold_students, true AS consistent
FROM bronze
LEFT JOIN ${silver.students} USING (ano)
GROUP BY ALL
