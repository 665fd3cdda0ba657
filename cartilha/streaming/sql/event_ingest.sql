SELECT arquivo, doc ->> 'id_aluno' AS id_aluno, doc ->> 'id_municipio' AS id_municipio,
    CASE WHEN json_type(doc, 'ano') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> 'ano' AS INTEGER) END AS ano,
    doc ->> 'rede' AS rede,
    CASE WHEN json_type(doc, 'proficiencia') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> 'proficiencia')::DOUBLE END AS proficiencia,
    CASE WHEN json_type(doc, 'peso_aluno') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> 'peso_aluno')::DOUBLE END AS peso_aluno,
    doc ->> 'timestamp_evento' AS timestamp_evento
FROM ${streaming.landed_objects}
WHERE regexp_matches(conteudo, '\S')
