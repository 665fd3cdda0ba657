WITH expected AS (
    SELECT id_municipio, unnest(range(2022, 2027)) AS ano FROM diretorio_municipio
), flagged AS (
    SELECT *,
        EXISTS (
            SELECT 1 FROM ${silver.typed_results} r
            WHERE r.id_municipio = e.id_municipio AND r.ano = e.ano
                AND origin = 'batch' AND id_aluno IS NOT NULL AND proficiencia IS NOT NULL
        ) AS has_students,
        EXISTS (
            SELECT 1 FROM municipio m
            WHERE m.id_municipio = e.id_municipio AND m.ano = e.ano AND isfinite(taxa_alfabetizacao)
        ) AS has_indicator,
        CASE WHEN ano >= 2024 THEN EXISTS (
            SELECT 1 FROM ${silver.targets} t
            WHERE t.id_municipio = e.id_municipio AND ano_meta = e.ano AND meta_percentual IS NOT NULL
        ) END AS has_target
    FROM expected e
)
SELECT * FROM flagged WHERE false IN (has_students, has_indicator, has_target)
