, means AS (
  SELECT grupo_id, id_estudiante, round_even((CAST(sum(CAST(nota AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(nota), 0)) * 100, 0) / 100 AS promedio_nota
  FROM clean_records
  WHERE grupo_id IS NOT NULL AND id_estudiante IS NOT NULL AND nota IS NOT NULL
  GROUP BY grupo_id, id_estudiante)
SELECT grupo_id, id_estudiante, promedio_nota,
       rank() OVER (PARTITION BY grupo_id ORDER BY promedio_nota DESC)::BIGINT AS puesto
FROM means
