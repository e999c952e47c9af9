SELECT count(*) FILTER (WHERE tipo_usuario = 'estudiante')::BIGINT AS total_estudiantes,
       round_even((CAST(sum(CAST(nota AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(nota), 0)) * 100, 0) / 100 AS promedio_general,
       round_even((CAST(sum(CAST(asistencia AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(asistencia), 0)) * 10, 0) / 10 AS asistencia_promedio,
       round_even((round_even((CASE WHEN regr_count(nota, asistencia) >= 2 AND min(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) < max(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) AND min(nota) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) < max(nota) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) THEN corr(nota, asistencia) END) * 10000, 0) / 10000) * 100, 0) / 100 AS correlacion
FROM clean_records
