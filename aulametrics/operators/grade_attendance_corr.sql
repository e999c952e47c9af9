SELECT round_even((CASE WHEN regr_count(nota, asistencia) >= 2 AND min(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) < max(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) AND min(nota) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) < max(nota) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) THEN corr(nota, asistencia) END) * 10000, 0) / 10000 AS correlacion FROM clean_records
