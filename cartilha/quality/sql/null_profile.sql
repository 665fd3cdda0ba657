SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (kind = 'DOUBLE' AND text LIKE '%nan') AS nan_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count,
    100 * (null_count + nan_count + blank_count) / row_count AS missing_pct
FROM ${quality.cells}
GROUP BY table_name, column_name
