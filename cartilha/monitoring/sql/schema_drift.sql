WITH declared (field_name, declared_type) AS (
    VALUES ('id_aluno', 'string'), ('id_municipio', 'string'), ('ano', 'number'), ('rede', 'string'),
        ('proficiencia', 'number'), ('peso_aluno', 'number'), ('timestamp_evento', 'string')
), objects AS (
    SELECT arquivo, make_timestamp(epoch_us(recebido_em)) AS landed, doc FROM ${streaming.landed_objects}
    WHERE doc IS NOT NULL
), members AS (
    SELECT landed, m.key AS field_name,
        CASE
            WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type)
        END AS json_type
    FROM objects, json_each(doc) m
    QUALIFY row_number() OVER (PARTITION BY arquivo, m.key ORDER BY m.id DESC) = 1
    UNION ALL
    SELECT landed, field_name, 'absent' FROM objects JOIN declared ON NOT list_contains(json_keys(doc), field_name)
)
SELECT field_name, json_type, count(*) AS file_count, min(landed) AS first_seen, max(landed) AS last_seen,
    CASE
        WHEN declared_type IS NULL THEN 'undeclared'
        WHEN json_type IN ('null', 'absent') THEN 'missing'
        WHEN json_type = declared_type THEN 'expected'
        ELSE 'other_type'
    END AS status
FROM members
LEFT JOIN declared USING (field_name)
GROUP BY field_name, json_type, declared_type
