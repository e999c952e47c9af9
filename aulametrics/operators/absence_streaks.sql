, ordered AS (
  SELECT id_estudiante, estado_asistencia = 'ausente' AS absent,
         row_number() OVER (PARTITION BY id_estudiante ORDER BY timestamp, record_id) AS rn
  FROM clean_records
  WHERE id_estudiante IS NOT NULL AND timestamp IS NOT NULL AND estado_asistencia IS NOT NULL),
islands AS (
  SELECT id_estudiante, absent,
         rn - row_number() OVER (PARTITION BY id_estudiante, absent ORDER BY rn) AS island
  FROM ordered),
runs AS (
  SELECT id_estudiante, count(*) AS len FROM islands WHERE absent GROUP BY id_estudiante, island),
totals AS (
  SELECT id_estudiante, count(*) FILTER (WHERE absent)::BIGINT AS ausencias FROM ordered GROUP BY id_estudiante)
SELECT t.id_estudiante, coalesce(max(r.len), 0)::BIGINT AS racha_max, t.ausencias
FROM totals t LEFT JOIN runs r ON r.id_estudiante = t.id_estudiante
GROUP BY t.id_estudiante, t.ausencias
