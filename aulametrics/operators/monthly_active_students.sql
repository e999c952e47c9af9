SELECT strftime(timestamp, '%Y-%m') AS mes, count(DISTINCT id_estudiante)::BIGINT AS estudiantes, count(*)::BIGINT AS filas
FROM clean_records WHERE timestamp IS NOT NULL AND id_estudiante IS NOT NULL GROUP BY 1
