-- The Silver students with what the directory says about their municipality.
SELECT s.*, proficiencia AS score, atingiu_ponto_corte AS is_literate, nome, sigla_uf, nome_regiao
FROM ${silver.students} s
LEFT JOIN diretorio_municipio USING (id_municipio)
