WITH fractions AS (
    SELECT *, literate / students AS r, sum(literate) OVER state / sum(students) OVER state AS p
    FROM ${gold.municipality_indicator}
    WHERE sigla_uf IS NOT NULL
    WINDOW state AS (PARTITION BY sigla_uf, ano)
), variances AS (
    SELECT *, p * (1 - p) AS v,
        greatest(
            sum(students * (r - p) ^ 2) OVER state / sum(students) OVER state - v / avg(students) OVER state, 0
        ) AS a
    FROM fractions
    WINDOW state AS (PARTITION BY sigla_uf, ano)
)
SELECT id_municipio, ano, sigla_uf, students, rate,
    100 * CASE WHEN a = 0 THEN p ELSE p + (r - p) * a / (a + v / students) END AS smoothed_rate
FROM variances
