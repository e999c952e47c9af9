SELECT year(fecha_registro) || '-S' || weekofyear(fecha_registro) AS semana, tipo_usuario, count(*)::BIGINT AS usuarios_nuevos
FROM clean_records WHERE fecha_registro IS NOT NULL AND tipo_usuario IS NOT NULL GROUP BY 1, 2
