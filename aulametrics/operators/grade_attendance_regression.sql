SELECT regr_count(nota, asistencia)::BIGINT AS pares,
       CASE WHEN regr_count(nota, asistencia) >= 2 AND min(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) < max(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) THEN regr_slope(nota, asistencia) END AS pendiente,
       CASE WHEN regr_count(nota, asistencia) >= 2 AND min(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) < max(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) THEN regr_intercept(nota, asistencia) END AS intercepto,
       CASE WHEN regr_count(nota, asistencia) >= 2 AND min(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) < max(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) AND min(nota) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) < max(nota) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) THEN power(corr(nota, asistencia), 2) END AS r2
FROM clean_records
