WITH issued_ahead AS (
    SELECT id_municipio, rede, ano_meta, meta_percentual AS target
    FROM ${silver.targets}
    WHERE abrangencia = 'municipio' AND meta_percentual IS NOT NULL AND ano < ano_meta
    QUALIFY row_number() OVER (PARTITION BY id_municipio, rede, ano_meta ORDER BY ano DESC, meta_percentual DESC) = 1
), results AS ${gold.network_indicator}
SELECT t.*, prev.students AS students_prev, prev.rate AS rate_prev, prev2.rate AS rate_prev2,
    target - prev.rate AS needed_gain, outcome.rate < target AS missed
FROM issued_ahead t
JOIN results prev ON prev.id_municipio = t.id_municipio AND prev.rede = t.rede AND prev.ano = ano_meta - 1
LEFT JOIN results prev2 ON prev2.id_municipio = t.id_municipio AND prev2.rede = t.rede AND prev2.ano = ano_meta - 2
LEFT JOIN results outcome ON outcome.id_municipio = t.id_municipio AND outcome.rede = t.rede AND outcome.ano = ano_meta
