WITH bands AS (
    SELECT id_municipio, ano,
        count(*) FILTER (score >= 723 AND score < 733) AS further_below,
        count(*) FILTER (score >= 733 AND score < 743) AS just_below,
        count(*) FILTER (score >= 743 AND score < 753) AS just_above,
        count(*) FILTER (score >= 753 AND score < 763) AS further_above
    FROM ${gold.placed_students}
    WHERE id_municipio IS NOT NULL
    GROUP BY ALL
)
SELECT id_municipio, ano, just_below, just_above,
    just_above - just_below - (further_above - further_below) / 3 AS excess,
    excess / nullif(sqrt(just_above + just_below + (further_above + further_below) / 9), 0) AS z_score,
    z_score > 3 AS suspicious
FROM bands
