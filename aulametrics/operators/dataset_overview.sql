SELECT count(*)::BIGINT AS total_registros, 17::BIGINT AS columnas, (count(*) FILTER (WHERE "record_id" IS NULL) + count(*) FILTER (WHERE "loaded_at" IS NULL) + count(*) FILTER (WHERE "id_estudiante" IS NULL) + count(*) FILTER (WHERE "nombre" IS NULL) + count(*) FILTER (WHERE "email" IS NULL) + count(*) FILTER (WHERE "telefono" IS NULL) + count(*) FILTER (WHERE "direccion" IS NULL) + count(*) FILTER (WHERE "tipo_usuario" IS NULL) + count(*) FILTER (WHERE "fecha_registro" IS NULL) + count(*) FILTER (WHERE "timestamp" IS NULL) + count(*) FILTER (WHERE "grupo_id" IS NULL) + count(*) FILTER (WHERE "materia" IS NULL) + count(*) FILTER (WHERE "nota" IS NULL) + count(*) FILTER (WHERE "asistencia" IS NULL) + count(*) FILTER (WHERE "estado_asistencia" IS NULL) + count(*) FILTER (WHERE "habilidades" IS NULL) + count(*) FILTER (WHERE "tipo_apoyo" IS NULL))::BIGINT AS valores_nulos
FROM clean_records
