SELECT id_estudiante, count(*)::BIGINT AS consultas
FROM clean_records WHERE tipo_usuario = 'familiar' AND id_estudiante IS NOT NULL GROUP BY id_estudiante
