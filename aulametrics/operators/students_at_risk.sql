, per_student AS (
  SELECT id_estudiante, count(*)::BIGINT AS filas, round_even((CAST(sum(CAST(asistencia AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(asistencia), 0)) * 100, 0) / 100 AS asistencia_promedio,
         count(nota)::BIGINT AS notas, count(*) FILTER (WHERE nota < 3.0)::BIGINT AS reprobadas,
         round_even((CAST(count(*) FILTER (WHERE nota < 3.0) AS DOUBLE) / nullif(count(nota), 0) * 100) * 100, 0) / 100 AS porcentaje_reprobacion,
         count(*) FILTER (WHERE estado_asistencia = 'ausente')::BIGINT AS ausencias,
         CAST(sum(CAST(asistencia AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(asistencia), 0) AS asistencia_exacta
  FROM clean_records WHERE tipo_usuario = 'estudiante' AND id_estudiante IS NOT NULL
  GROUP BY id_estudiante),
flagged AS (
  SELECT *, coalesce(asistencia_exacta < 80, false) AS low, (notas > 0 AND 100 * reprobadas >= 50 * notas) AS failing
  FROM per_student)
SELECT id_estudiante, filas, asistencia_promedio, notas, reprobadas, porcentaje_reprobacion, ausencias,
       CASE WHEN low AND failing THEN 'ambos' WHEN low THEN 'asistencia' ELSE 'notas' END AS motivo
FROM flagged WHERE low OR failing
