SELECT 'id_estudiante' AS columna_x, 'id_estudiante' AS columna_y, CAST(CASE WHEN min(id_estudiante) < max(id_estudiante) THEN 1.0 END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'id_estudiante' AS columna_x, 'grupo_id' AS columna_y, CAST(CASE WHEN regr_count(grupo_id, id_estudiante) >= 2 AND min(id_estudiante) FILTER (WHERE grupo_id IS NOT NULL AND id_estudiante IS NOT NULL) < max(id_estudiante) FILTER (WHERE grupo_id IS NOT NULL AND id_estudiante IS NOT NULL) AND min(grupo_id) FILTER (WHERE grupo_id IS NOT NULL AND id_estudiante IS NOT NULL) < max(grupo_id) FILTER (WHERE grupo_id IS NOT NULL AND id_estudiante IS NOT NULL) THEN corr(grupo_id, id_estudiante) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'id_estudiante' AS columna_x, 'nota' AS columna_y, CAST(CASE WHEN regr_count(nota, id_estudiante) >= 2 AND min(id_estudiante) FILTER (WHERE nota IS NOT NULL AND id_estudiante IS NOT NULL) < max(id_estudiante) FILTER (WHERE nota IS NOT NULL AND id_estudiante IS NOT NULL) AND min(nota) FILTER (WHERE nota IS NOT NULL AND id_estudiante IS NOT NULL) < max(nota) FILTER (WHERE nota IS NOT NULL AND id_estudiante IS NOT NULL) THEN corr(nota, id_estudiante) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'id_estudiante' AS columna_x, 'asistencia' AS columna_y, CAST(CASE WHEN regr_count(asistencia, id_estudiante) >= 2 AND min(id_estudiante) FILTER (WHERE asistencia IS NOT NULL AND id_estudiante IS NOT NULL) < max(id_estudiante) FILTER (WHERE asistencia IS NOT NULL AND id_estudiante IS NOT NULL) AND min(asistencia) FILTER (WHERE asistencia IS NOT NULL AND id_estudiante IS NOT NULL) < max(asistencia) FILTER (WHERE asistencia IS NOT NULL AND id_estudiante IS NOT NULL) THEN corr(asistencia, id_estudiante) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'grupo_id' AS columna_x, 'id_estudiante' AS columna_y, CAST(CASE WHEN regr_count(id_estudiante, grupo_id) >= 2 AND min(grupo_id) FILTER (WHERE id_estudiante IS NOT NULL AND grupo_id IS NOT NULL) < max(grupo_id) FILTER (WHERE id_estudiante IS NOT NULL AND grupo_id IS NOT NULL) AND min(id_estudiante) FILTER (WHERE id_estudiante IS NOT NULL AND grupo_id IS NOT NULL) < max(id_estudiante) FILTER (WHERE id_estudiante IS NOT NULL AND grupo_id IS NOT NULL) THEN corr(id_estudiante, grupo_id) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'grupo_id' AS columna_x, 'grupo_id' AS columna_y, CAST(CASE WHEN min(grupo_id) < max(grupo_id) THEN 1.0 END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'grupo_id' AS columna_x, 'nota' AS columna_y, CAST(CASE WHEN regr_count(nota, grupo_id) >= 2 AND min(grupo_id) FILTER (WHERE nota IS NOT NULL AND grupo_id IS NOT NULL) < max(grupo_id) FILTER (WHERE nota IS NOT NULL AND grupo_id IS NOT NULL) AND min(nota) FILTER (WHERE nota IS NOT NULL AND grupo_id IS NOT NULL) < max(nota) FILTER (WHERE nota IS NOT NULL AND grupo_id IS NOT NULL) THEN corr(nota, grupo_id) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'grupo_id' AS columna_x, 'asistencia' AS columna_y, CAST(CASE WHEN regr_count(asistencia, grupo_id) >= 2 AND min(grupo_id) FILTER (WHERE asistencia IS NOT NULL AND grupo_id IS NOT NULL) < max(grupo_id) FILTER (WHERE asistencia IS NOT NULL AND grupo_id IS NOT NULL) AND min(asistencia) FILTER (WHERE asistencia IS NOT NULL AND grupo_id IS NOT NULL) < max(asistencia) FILTER (WHERE asistencia IS NOT NULL AND grupo_id IS NOT NULL) THEN corr(asistencia, grupo_id) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'nota' AS columna_x, 'id_estudiante' AS columna_y, CAST(CASE WHEN regr_count(id_estudiante, nota) >= 2 AND min(nota) FILTER (WHERE id_estudiante IS NOT NULL AND nota IS NOT NULL) < max(nota) FILTER (WHERE id_estudiante IS NOT NULL AND nota IS NOT NULL) AND min(id_estudiante) FILTER (WHERE id_estudiante IS NOT NULL AND nota IS NOT NULL) < max(id_estudiante) FILTER (WHERE id_estudiante IS NOT NULL AND nota IS NOT NULL) THEN corr(id_estudiante, nota) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'nota' AS columna_x, 'grupo_id' AS columna_y, CAST(CASE WHEN regr_count(grupo_id, nota) >= 2 AND min(nota) FILTER (WHERE grupo_id IS NOT NULL AND nota IS NOT NULL) < max(nota) FILTER (WHERE grupo_id IS NOT NULL AND nota IS NOT NULL) AND min(grupo_id) FILTER (WHERE grupo_id IS NOT NULL AND nota IS NOT NULL) < max(grupo_id) FILTER (WHERE grupo_id IS NOT NULL AND nota IS NOT NULL) THEN corr(grupo_id, nota) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'nota' AS columna_x, 'nota' AS columna_y, CAST(CASE WHEN min(nota) < max(nota) THEN 1.0 END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'nota' AS columna_x, 'asistencia' AS columna_y, CAST(CASE WHEN regr_count(asistencia, nota) >= 2 AND min(nota) FILTER (WHERE asistencia IS NOT NULL AND nota IS NOT NULL) < max(nota) FILTER (WHERE asistencia IS NOT NULL AND nota IS NOT NULL) AND min(asistencia) FILTER (WHERE asistencia IS NOT NULL AND nota IS NOT NULL) < max(asistencia) FILTER (WHERE asistencia IS NOT NULL AND nota IS NOT NULL) THEN corr(asistencia, nota) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'asistencia' AS columna_x, 'id_estudiante' AS columna_y, CAST(CASE WHEN regr_count(id_estudiante, asistencia) >= 2 AND min(asistencia) FILTER (WHERE id_estudiante IS NOT NULL AND asistencia IS NOT NULL) < max(asistencia) FILTER (WHERE id_estudiante IS NOT NULL AND asistencia IS NOT NULL) AND min(id_estudiante) FILTER (WHERE id_estudiante IS NOT NULL AND asistencia IS NOT NULL) < max(id_estudiante) FILTER (WHERE id_estudiante IS NOT NULL AND asistencia IS NOT NULL) THEN corr(id_estudiante, asistencia) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'asistencia' AS columna_x, 'grupo_id' AS columna_y, CAST(CASE WHEN regr_count(grupo_id, asistencia) >= 2 AND min(asistencia) FILTER (WHERE grupo_id IS NOT NULL AND asistencia IS NOT NULL) < max(asistencia) FILTER (WHERE grupo_id IS NOT NULL AND asistencia IS NOT NULL) AND min(grupo_id) FILTER (WHERE grupo_id IS NOT NULL AND asistencia IS NOT NULL) < max(grupo_id) FILTER (WHERE grupo_id IS NOT NULL AND asistencia IS NOT NULL) THEN corr(grupo_id, asistencia) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'asistencia' AS columna_x, 'nota' AS columna_y, CAST(CASE WHEN regr_count(nota, asistencia) >= 2 AND min(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) < max(asistencia) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) AND min(nota) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) < max(nota) FILTER (WHERE nota IS NOT NULL AND asistencia IS NOT NULL) THEN corr(nota, asistencia) END AS DOUBLE) AS correlacion FROM clean_records
UNION ALL
SELECT 'asistencia' AS columna_x, 'asistencia' AS columna_y, CAST(CASE WHEN min(asistencia) < max(asistencia) THEN 1.0 END AS DOUBLE) AS correlacion FROM clean_records
