WITH bands AS (
    SELECT nome_regiao, ano, 743 + 25 * floor((score - 743) / 25) AS band_start, count(*) AS students
    FROM ${gold.placed_students}
    WHERE nome_regiao IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * students / sum(students) OVER whole AS "share",
    100 * sum(students) OVER (whole ORDER BY band_start) / sum(students) OVER whole AS cumulative_share
FROM bands
WINDOW whole AS (PARTITION BY nome_regiao, ano)
