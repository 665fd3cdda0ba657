-- The landed files, each with its content as JSON if that is one complete object.
SELECT *,
    CASE WHEN json_valid(conteudo) THEN CASE WHEN json_type(conteudo) = 'OBJECT' THEN conteudo::JSON END END AS doc
FROM landing_eventos
