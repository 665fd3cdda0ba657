WITH tests AS (
    SELECT DISTINCT id_aluno, ano, event_time, proficiencia AS score FROM ${streaming.timed_events}
    WHERE proficiencia IS NOT NULL
)
SELECT id_aluno, ano, a.event_time AS first_time, a.score AS first_score,
    b.event_time AS second_time, b.score AS second_score,
    CASE
        WHEN a.score < 743 AND b.score >= 743 THEN 'gained'
        WHEN a.score >= 743 AND b.score < 743 THEN 'lost'
        ELSE 'same'
    END AS verdict
FROM tests a
JOIN tests b USING (id_aluno, ano)
WHERE b.event_time > a.event_time AND b.event_time <= a.event_time + INTERVAL 7 DAYS
