, mentions AS (
  SELECT r.tipo_usuario, lower(trim(item, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS habilidad
  FROM clean_records r, unnest(string_split(r.habilidades, ',')) AS t(item)
  WHERE r.habilidades IS NOT NULL),
counted AS (SELECT tipo_usuario, habilidad, count(*)::BIGINT AS frecuencia FROM mentions
            WHERE tipo_usuario IS NOT NULL GROUP BY tipo_usuario, habilidad),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tipo_usuario ORDER BY frecuencia DESC, habilidad) AS puesto FROM counted)
SELECT tipo_usuario, puesto::INTEGER AS puesto, habilidad, frecuencia FROM ranked WHERE puesto <= 10
