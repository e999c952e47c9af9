SELECT id_estudiante, round_even((CAST(sum(CAST(asistencia AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(asistencia), 0)) * 100, 0) / 100 AS asistencia_promedio
FROM clean_records WHERE id_estudiante IS NOT NULL GROUP BY id_estudiante
