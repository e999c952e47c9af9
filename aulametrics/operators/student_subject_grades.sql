SELECT id_estudiante, materia, count(*)::BIGINT AS filas, count(nota)::BIGINT AS notas,
       round_even((CAST(sum(CAST(nota AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(nota), 0)) * 100, 0) / 100 AS promedio_nota, count(*) FILTER (WHERE nota < 3.0)::BIGINT AS reprobadas
FROM clean_records WHERE id_estudiante IS NOT NULL AND materia IS NOT NULL
GROUP BY id_estudiante, materia
