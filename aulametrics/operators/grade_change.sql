, dated AS (
  SELECT id_estudiante, materia, nota,
         row_number() OVER (PARTITION BY id_estudiante, materia ORDER BY timestamp, record_id) AS first_rank,
         row_number() OVER (PARTITION BY id_estudiante, materia ORDER BY timestamp DESC, record_id DESC) AS last_rank,
         count(*) OVER (PARTITION BY id_estudiante, materia) AS n
  FROM clean_records
  WHERE id_estudiante IS NOT NULL AND materia IS NOT NULL AND nota IS NOT NULL AND timestamp IS NOT NULL)
SELECT id_estudiante, materia,
       max(CASE WHEN first_rank = 1 THEN nota END) AS primera_nota,
       max(CASE WHEN last_rank = 1 THEN nota END) AS ultima_nota,
       round_even((max(CASE WHEN last_rank = 1 THEN nota END) - max(CASE WHEN first_rank = 1 THEN nota END)) * 100, 0) / 100 AS cambio,
       max(n)::BIGINT AS notas
FROM dated WHERE n >= 2 GROUP BY id_estudiante, materia
