WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY nome_regiao, ano ORDER BY score) AS i
    FROM ${gold.placed_students}
    WHERE nome_regiao IS NOT NULL AND score > 0
)
SELECT nome_regiao, ano, count(*) AS students, avg(score) AS mean_score,
    2 * sum(i * score) / (students * sum(score)) - (students + 1) / students AS gini
FROM numbered
GROUP BY nome_regiao, ano
