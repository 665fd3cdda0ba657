WITH schools AS (
    SELECT id_escola, id_municipio, ano, count(*) AS students, count(*) FILTER (is_literate) AS literate
    FROM ${gold.placed_students}
    WHERE id_municipio IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, sum(students) OVER town - students AS other_students, sum(literate) OVER town - literate AS other_literate
    FROM schools
    WINDOW town AS (PARTITION BY id_municipio, ano)
)
SELECT id_escola, id_municipio, ano, students, CASE WHEN students >= 10 THEN 100 * literate / students END AS rate,
    CASE WHEN other_students >= 10 THEN 100 * other_literate / other_students END AS others_rate,
    rate - others_rate AS gap
FROM compared
WHERE id_escola IS NOT NULL
