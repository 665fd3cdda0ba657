WITH faults AS (
    SELECT arquivo, conteudo, doc,
        CASE
            WHEN json_type(doc, 'id_aluno') NOT IN ('VARCHAR', 'NULL') THEN 'id_aluno'
            WHEN json_type(doc, 'id_municipio') NOT IN ('VARCHAR', 'NULL') THEN 'id_municipio'
            WHEN json_type(doc, 'ano') <> 'NULL' AND ano IS NULL THEN 'ano'
            WHEN json_type(doc, 'rede') NOT IN ('VARCHAR', 'NULL') THEN 'rede'
            WHEN json_type(doc, 'proficiencia') <> 'NULL' AND proficiencia IS NULL THEN 'proficiencia'
            WHEN json_type(doc, 'peso_aluno') <> 'NULL' AND peso_aluno IS NULL THEN 'peso_aluno'
            WHEN json_type(doc, 'timestamp_evento') NOT IN ('VARCHAR', 'NULL') THEN 'timestamp_evento'
        END AS mistyped,
        CASE
            WHEN id_aluno IS NULL THEN 'id_aluno'
            WHEN id_municipio IS NULL THEN 'id_municipio'
            WHEN ano IS NULL THEN 'ano'
            WHEN timestamp_evento IS NULL THEN 'timestamp_evento'
        END AS lacking,
        CASE WHEN TRY_CAST(timestamp_evento AS TIMESTAMPTZ) IS NULL
            OR NOT regexp_full_match(timestamp_evento, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN 'timestamp_evento'
        END AS untimed
    FROM ${streaming.landed_objects}
    LEFT JOIN ${streaming.event_ingest} USING (arquivo)
)
SELECT arquivo,
    CASE
        WHEN NOT regexp_matches(conteudo, '\S') THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN mistyped IS NOT NULL THEN 'wrong_type'
        WHEN lacking IS NOT NULL THEN 'missing_required'
        WHEN untimed IS NOT NULL THEN 'bad_time'
        ELSE 'accepted'
    END AS status,
    CASE WHEN doc IS NOT NULL THEN coalesce(mistyped, lacking, untimed) END AS field_name
FROM faults
