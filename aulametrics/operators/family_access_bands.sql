, bands AS (SELECT * FROM (VALUES ('Madrugada', 1, 6), ('Mañana', 7, 12), ('Tarde', 13, 18), ('Noche', 19, 23)) AS b(franja_horaria, lo, hi)),
access AS (SELECT hour(timestamp) AS h FROM clean_records WHERE tipo_usuario = 'familiar' AND timestamp IS NOT NULL)
SELECT franja_horaria, (SELECT count(*) FROM access WHERE h BETWEEN lo AND hi)::BIGINT AS accesos FROM bands
