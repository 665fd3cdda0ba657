WITH offered AS (
    SELECT *, CASE WHEN json_valid(conteudo) THEN conteudo::JSON END AS doc
    FROM (FROM landing_eventos UNION ALL BY NAME FROM landing_correcoes)
), valid AS (
    SELECT arquivo, id_correcao, recebido_em, doc ->> 'id_aluno' AS id_aluno, doc ->> 'id_municipio' AS id_municipio,
        TRY_CAST(doc ->> 'ano' AS INTEGER) AS ano, doc ->> 'rede' AS rede,
        TRY_CAST(doc ->> 'proficiencia' AS DOUBLE) AS proficiencia,
        TRY_CAST(doc ->> 'peso_aluno' AS DOUBLE) AS peso_aluno, doc ->> 'timestamp_evento' AS timestamp_evento
    FROM offered
    WHERE json_type(doc, 'id_aluno') = 'VARCHAR' AND json_type(doc, 'id_municipio') = 'VARCHAR'
        AND json_type(doc, 'ano') IN ('BIGINT', 'UBIGINT') AND ano IS NOT NULL
        AND coalesce(json_type(doc, 'rede'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(doc, 'proficiencia'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
        AND coalesce(json_type(doc, 'peso_aluno'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
        AND regexp_full_match(timestamp_evento, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        AND TRY_CAST(timestamp_evento AS TIMESTAMPTZ) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY arquivo ORDER BY id_correcao IS NOT NULL, recebido_em, id_correcao) = 1
)
SELECT arquivo,
    CASE WHEN id_aluno IS NULL THEN 'quarantined' WHEN id_correcao IS NULL THEN 'accepted' ELSE 'replayed' END AS status,
    id_correcao, id_aluno, id_municipio, ano, rede, proficiencia, peso_aluno, timestamp_evento,
    (id_aluno IS NOT NULL)::BIGINT AS copies
FROM landing_eventos LEFT JOIN valid USING (arquivo)
