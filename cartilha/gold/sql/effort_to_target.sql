WITH missed AS (
    SELECT t.id_municipio, t.rede, ano_meta, target, students, literate,
        list_min([k FOR k IN range(1, students + 1) IF 100 * (literate + k) / students >= target]) AS students_needed
    FROM ${silver.targets_in_force} t
    JOIN ${gold.network_indicator} n ON n.id_municipio = t.id_municipio AND n.rede = t.rede AND n.ano = ano_meta
    WHERE target <= 100 AND target > rate
), lacking AS (
    SELECT id_municipio, rede, ano AS ano_meta, list(743 - proficiencia ORDER BY proficiencia DESC) AS points
    FROM ${silver.students}
    WHERE proficiencia < 743
    GROUP BY ALL
)
SELECT missed.*, list_sum(points[1:students_needed]) AS points_needed
FROM missed
JOIN lacking USING (id_municipio, rede, ano_meta)
