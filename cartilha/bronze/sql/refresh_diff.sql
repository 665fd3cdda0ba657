WITH loads AS (
    SELECT *, 1 AS earlier, 0 AS later FROM municipio
    UNION ALL BY NAME
    SELECT * EXCLUDE (percentual_participacao), 0 AS earlier, 1 AS later FROM municipio_recarga
), copies AS (
    SELECT * EXCLUDE (earlier, later), sum(earlier)::BIGINT AS old_copies, sum(later)::BIGINT AS new_copies
    FROM loads
    GROUP BY ALL
)
SELECT *, CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'recounted' END AS change_kind
FROM copies
WHERE old_copies <> new_copies
