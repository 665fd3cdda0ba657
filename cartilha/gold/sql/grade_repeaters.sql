WITH students AS ${gold.placed_students}
SELECT now.id_municipio, now.ano, count(*) AS repeaters, avg(now.score - earlier.score) AS mean_gain,
    count(*) FILTER (NOT earlier.is_literate) AS below_before,
    count(*) FILTER (NOT earlier.is_literate AND now.is_literate) AS recovered,
    100 * recovered / nullif(below_before, 0) AS recovery_rate
FROM students now
JOIN students earlier ON earlier.id_aluno = now.id_aluno AND earlier.ano = now.ano - 1
WHERE now.id_municipio IS NOT NULL
GROUP BY now.id_municipio, now.ano
