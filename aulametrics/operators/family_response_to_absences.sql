SELECT a.record_id, a.id_estudiante, a.timestamp AS ausencia, min(f.timestamp) AS consulta
FROM clean_records a
LEFT JOIN clean_records f
  ON f.id_estudiante = a.id_estudiante AND f.tipo_usuario = 'familiar'
 AND f.timestamp > a.timestamp AND f.timestamp <= a.timestamp + INTERVAL 7 DAY
WHERE a.estado_asistencia = 'ausente' AND a.id_estudiante IS NOT NULL AND a.timestamp IS NOT NULL
GROUP BY a.record_id, a.id_estudiante, a.timestamp
