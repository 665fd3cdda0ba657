SELECT id_municipio, (row_number() OVER (ORDER BY id_municipio))::INTEGER AS list_position
FROM (SELECT DISTINCT id_municipio FROM municipio WHERE id_municipio IS NOT NULL)
QUALIFY list_position <= 200
