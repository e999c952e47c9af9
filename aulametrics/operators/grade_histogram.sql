SELECT materia, floor(nota * 2) / 2 AS desde, count(*)::BIGINT AS filas
FROM clean_records WHERE materia IS NOT NULL AND nota IS NOT NULL
GROUP BY materia, floor(nota * 2) / 2
