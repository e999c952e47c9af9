SELECT id_estudiante, count(*)::BIGINT AS ausencias
FROM clean_records WHERE estado_asistencia = 'ausente' AND id_estudiante IS NOT NULL
GROUP BY id_estudiante HAVING count(*) > 3
