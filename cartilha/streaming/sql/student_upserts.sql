SELECT id_aluno, ano, id_municipio, rede, proficiencia, peso_aluno, atingiu_ponto_corte,
    CASE WHEN was_stored IS NULL THEN 'inserted' WHEN origin = 'stream' THEN 'updated' ELSE 'unchanged' END
        AS merge_action
FROM ${silver.students_with_stream} s
SEMI JOIN ${streaming.streamed_students} USING (id_aluno, ano)
LEFT JOIN (SELECT id_aluno, ano, true AS was_stored FROM ${silver.students}) USING (id_aluno, ano)
