SELECT 'record_id' AS columna, count(*) FILTER (WHERE "record_id" IS NULL)::BIGINT AS nulos, (0)::BIGINT AS vacios, (0)::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'loaded_at' AS columna, count(*) FILTER (WHERE "loaded_at" IS NULL)::BIGINT AS nulos, (0)::BIGINT AS vacios, (0)::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'id_estudiante' AS columna, count(*) FILTER (WHERE "id_estudiante" IS NULL)::BIGINT AS nulos, (0)::BIGINT AS vacios, (0)::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'nombre' AS columna, count(*) FILTER (WHERE "nombre" IS NULL)::BIGINT AS nulos, (count(*) FILTER (WHERE trim("nombre", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''))::BIGINT AS vacios, (count(*) FILTER (WHERE trim("nombre", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> "nombre"))::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'email' AS columna, count(*) FILTER (WHERE "email" IS NULL)::BIGINT AS nulos, (count(*) FILTER (WHERE trim("email", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''))::BIGINT AS vacios, (count(*) FILTER (WHERE trim("email", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> "email"))::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'telefono' AS columna, count(*) FILTER (WHERE "telefono" IS NULL)::BIGINT AS nulos, (count(*) FILTER (WHERE trim("telefono", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''))::BIGINT AS vacios, (count(*) FILTER (WHERE trim("telefono", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> "telefono"))::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'direccion' AS columna, count(*) FILTER (WHERE "direccion" IS NULL)::BIGINT AS nulos, (count(*) FILTER (WHERE trim("direccion", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''))::BIGINT AS vacios, (count(*) FILTER (WHERE trim("direccion", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> "direccion"))::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'tipo_usuario' AS columna, count(*) FILTER (WHERE "tipo_usuario" IS NULL)::BIGINT AS nulos, (count(*) FILTER (WHERE trim("tipo_usuario", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''))::BIGINT AS vacios, (count(*) FILTER (WHERE trim("tipo_usuario", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> "tipo_usuario"))::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'fecha_registro' AS columna, count(*) FILTER (WHERE "fecha_registro" IS NULL)::BIGINT AS nulos, (0)::BIGINT AS vacios, (0)::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'timestamp' AS columna, count(*) FILTER (WHERE "timestamp" IS NULL)::BIGINT AS nulos, (0)::BIGINT AS vacios, (0)::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'grupo_id' AS columna, count(*) FILTER (WHERE "grupo_id" IS NULL)::BIGINT AS nulos, (0)::BIGINT AS vacios, (0)::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'materia' AS columna, count(*) FILTER (WHERE "materia" IS NULL)::BIGINT AS nulos, (count(*) FILTER (WHERE trim("materia", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''))::BIGINT AS vacios, (count(*) FILTER (WHERE trim("materia", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> "materia"))::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'nota' AS columna, count(*) FILTER (WHERE "nota" IS NULL)::BIGINT AS nulos, (0)::BIGINT AS vacios, (0)::BIGINT AS con_espacios, (count(*) FILTER (WHERE isnan("nota")))::BIGINT AS nan, (count(*) FILTER (WHERE NOT isnan("nota") AND ("nota" < 1 OR "nota" > 5)))::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'asistencia' AS columna, count(*) FILTER (WHERE "asistencia" IS NULL)::BIGINT AS nulos, (0)::BIGINT AS vacios, (0)::BIGINT AS con_espacios, (count(*) FILTER (WHERE isnan("asistencia")))::BIGINT AS nan, (count(*) FILTER (WHERE NOT isnan("asistencia") AND ("asistencia" < 0 OR "asistencia" > 100)))::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'estado_asistencia' AS columna, count(*) FILTER (WHERE "estado_asistencia" IS NULL)::BIGINT AS nulos, (count(*) FILTER (WHERE trim("estado_asistencia", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''))::BIGINT AS vacios, (count(*) FILTER (WHERE trim("estado_asistencia", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> "estado_asistencia"))::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'habilidades' AS columna, count(*) FILTER (WHERE "habilidades" IS NULL)::BIGINT AS nulos, (count(*) FILTER (WHERE trim("habilidades", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''))::BIGINT AS vacios, (count(*) FILTER (WHERE trim("habilidades", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> "habilidades"))::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
UNION ALL
SELECT 'tipo_apoyo' AS columna, count(*) FILTER (WHERE "tipo_apoyo" IS NULL)::BIGINT AS nulos, (count(*) FILTER (WHERE trim("tipo_apoyo", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = ''))::BIGINT AS vacios, (count(*) FILTER (WHERE trim("tipo_apoyo", chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> "tipo_apoyo"))::BIGINT AS con_espacios, (0)::BIGINT AS nan, (0)::BIGINT AS fuera_de_rango FROM school_records
