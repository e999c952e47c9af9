SELECT id_estudiante, tipo_usuario,
       max_by(nombre, (loaded_at, record_id)) FILTER (nombre <> '') AS nombre,
       max_by(email, (loaded_at, record_id)) FILTER (email <> '') AS email,
       max_by(telefono, (loaded_at, record_id)) FILTER (telefono <> '') AS telefono,
       max_by(direccion, (loaded_at, record_id)) FILTER (direccion <> '') AS direccion,
       max(loaded_at) AS ultima_llegada, count(*) AS registros
FROM clean_records
WHERE id_estudiante IS NOT NULL AND tipo_usuario IS NOT NULL
GROUP BY ALL
