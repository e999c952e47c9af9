SELECT record_id, count(*)::BIGINT AS filas,
       count(DISTINCT ("record_id", "loaded_at", "id_estudiante", "nombre", "email", "telefono", "direccion", "tipo_usuario", "fecha_registro", "timestamp", "grupo_id", "materia", "nota", "asistencia", "estado_asistencia", "habilidades", "tipo_apoyo")) = 1 AS identicas,
       min(loaded_at) AS primera_llegada, max(loaded_at) AS ultima_llegada
FROM school_records GROUP BY record_id HAVING count(*) > 1
