WITH bands AS (
    SELECT sigla_uf, ano, floor(least(greatest(proficiencia, 400), 950) / 50) AS band,
        count(*) FILTER (origin = 'batch') AS batch, count(*) FILTER (origin = 'stream') AS stream
    FROM ${silver.typed_results}
    JOIN diretorio_municipio USING (id_municipio)
    WHERE id_aluno IS NOT NULL AND ano IS NOT NULL AND proficiencia IS NOT NULL AND sigla_uf IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, (batch + 0.5) / sum(batch + 0.5) OVER whole AS p, (stream + 0.5) / sum(stream + 0.5) OVER whole AS q
    FROM bands
    WINDOW whole AS (PARTITION BY sigla_uf, ano)
)
SELECT sigla_uf, ano, sum(batch)::BIGINT AS batch_results, sum(stream)::BIGINT AS stream_results,
    sum((q - p) * ln(q / p)) AS stability_index,
    stability_index > 0.25 + 3 * (count(*) - 1) * (1 / batch_results + 1 / stream_results) AS drifted
FROM shares
GROUP BY sigla_uf, ano
HAVING batch_results > 0 AND stream_results > 0
