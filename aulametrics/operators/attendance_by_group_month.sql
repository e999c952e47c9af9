SELECT grupo_id, strftime(timestamp, '%Y-%m') AS mes, count(*)::BIGINT AS filas,
       round_even((CAST(sum(CAST(asistencia AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(asistencia), 0)) * 100, 0) / 100 AS asistencia_promedio,
       count(*) FILTER (WHERE estado_asistencia = 'ausente')::BIGINT AS ausencias
FROM clean_records WHERE grupo_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY grupo_id, strftime(timestamp, '%Y-%m')
