SELECT id_estudiante, count(*)::BIGINT AS filas,
       round_even((CAST(sum(CAST(nota AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(nota), 0)) * 100, 0) / 100 AS promedio_nota,
       round_even((CAST(sum(CAST(asistencia AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(asistencia), 0)) * 100, 0) / 100 AS asistencia_promedio,
       count(*) FILTER (WHERE estado_asistencia = 'ausente')::BIGINT AS ausencias,
       count(*) FILTER (WHERE nota < 3.0)::BIGINT AS reprobadas,
       count(*) FILTER (WHERE tipo_usuario = 'familiar')::BIGINT AS consultas_familiares
FROM clean_records WHERE id_estudiante IS NOT NULL GROUP BY id_estudiante
