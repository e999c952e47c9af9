, persons AS (
  SELECT DISTINCT strftime(fecha_registro, '%Y-%m') AS cohorte, strftime(timestamp, '%Y-%m') AS mes,
         (year(timestamp) * 12 + month(timestamp)) - (year(fecha_registro) * 12 + month(fecha_registro)) AS meses_desde,
         id_estudiante, tipo_usuario
  FROM clean_records
  WHERE id_estudiante IS NOT NULL AND tipo_usuario IS NOT NULL AND fecha_registro IS NOT NULL AND timestamp IS NOT NULL)
SELECT cohorte, mes, meses_desde::INTEGER AS meses_desde, count(*)::BIGINT AS personas
FROM persons GROUP BY cohorte, mes, meses_desde
