WITH schools AS (
    SELECT id_escola, ano, count(*) AS students, avg(proficiencia) AS mean_score
    FROM ${silver.students}
    WHERE id_escola IS NOT NULL
    GROUP BY id_escola, ano
    HAVING count(*) >= 10
), centred AS (
    SELECT *, median(mean_score) OVER (PARTITION BY ano) AS median_score FROM schools
), spread AS (
    SELECT *, median(abs(mean_score - median_score)) OVER (PARTITION BY ano) AS mad FROM centred
)
SELECT *, (mean_score - median_score) / mad AS deviation FROM spread WHERE mad > 0 AND abs(deviation) > 4
