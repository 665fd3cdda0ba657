-- One row per value of the nine raw tables: its table, its column, its type and its text.
SELECT table_name, column_name, cell.kind, cell.text
FROM (
    SELECT 'uf' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM uf)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'municipio' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM municipio)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'meta_brasil' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM meta_brasil)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'meta_uf' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM meta_uf)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'meta_municipio' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM meta_municipio)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'alunos' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM alunos)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'diretorio_uf' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM diretorio_uf)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'diretorio_municipio' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM diretorio_municipio)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'alunos_streaming' AS table_name, *
    FROM (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM alunos_streaming)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
