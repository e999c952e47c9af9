SELECT strftime(timestamp, '%Y-%m') AS mes, count(*)::BIGINT AS consultas, count(DISTINCT id_estudiante)::BIGINT AS estudiantes
FROM clean_records WHERE tipo_usuario = 'familiar' AND timestamp IS NOT NULL GROUP BY strftime(timestamp, '%Y-%m')
