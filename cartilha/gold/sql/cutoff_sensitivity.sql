WITH rates AS (
    SELECT sigla_uf, ano, cutoff, count(*) AS students, count(*) FILTER (score >= cutoff) AS literate,
        100 * literate / students AS rate
    FROM (SELECT *, unnest([723, 733, 743, 753, 763]) AS cutoff FROM ${gold.placed_students})
    WHERE sigla_uf IS NOT NULL
    GROUP BY sigla_uf, ano, cutoff
)
SELECT *, rank() OVER (PARTITION BY ano, cutoff ORDER BY rate DESC) AS state_rank FROM rates
