SELECT abrangencia, sigla_uf, id_municipio, rede, ano_meta, ano AS base_year, meta_percentual AS target
FROM ${silver.targets}
WHERE meta_percentual IS NOT NULL AND rede IS NOT NULL
    AND (abrangencia = 'brasil' OR coalesce(sigla_uf, id_municipio) IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY abrangencia, sigla_uf, id_municipio, rede, ano_meta ORDER BY ano DESC NULLS LAST, meta_percentual DESC
) = 1
