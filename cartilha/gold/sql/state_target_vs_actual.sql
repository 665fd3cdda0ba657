WITH counted AS (
    SELECT abrangencia, t.sigla_uf, t.rede, ano_meta, target, count(id_aluno) AS students,
        100 * count(*) FILTER (is_literate) / nullif(students, 0) AS rate
    FROM ${silver.targets_in_force} t
    LEFT JOIN ${gold.placed_students} s
        ON s.rede = t.rede AND s.ano = ano_meta AND (abrangencia = 'brasil' OR s.sigla_uf = t.sigla_uf)
    WHERE abrangencia <> 'municipio'
    GROUP BY abrangencia, t.sigla_uf, t.rede, ano_meta, target
)
SELECT *, rate - target AS gap, rate >= target AS met FROM counted
