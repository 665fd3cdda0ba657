WITH students AS ${silver.students},
schools AS (
    SELECT id_escola, ano, id_municipio AS likely_municipality, count(*) AS schoolmates
    FROM students
    SEMI JOIN diretorio_municipio USING (id_municipio)
    GROUP BY id_escola, ano, id_municipio
    QUALIFY row_number() OVER (PARTITION BY id_escola, ano ORDER BY count(*) DESC, id_municipio) = 1
)
SELECT id_aluno, ano, id_municipio, id_escola, likely_municipality, schoolmates
FROM students
ANTI JOIN diretorio_municipio USING (id_municipio)
LEFT JOIN schools USING (id_escola, ano)
