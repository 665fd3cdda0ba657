-- The streamed rows with finite numbers, and with their times in UTC.
SELECT * REPLACE (
        CASE WHEN isfinite(proficiencia) THEN proficiencia END AS proficiencia,
        CASE WHEN isfinite(peso_aluno) THEN peso_aluno END AS peso_aluno,
        make_timestamp(epoch_us(recebido_em)) AS recebido_em
    ),
    CASE
        WHEN regexp_full_match(timestamp_evento, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN TRY_CAST(timestamp_evento AS TIMESTAMP)
        WHEN regexp_full_match(timestamp_evento, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST(timestamp_evento AS TIMESTAMPTZ)))
    END AS event_time
FROM alunos_streaming
