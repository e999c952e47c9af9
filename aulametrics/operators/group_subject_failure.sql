SELECT grupo_id, materia, count(*) FILTER (WHERE nota < 3.0)::BIGINT AS reprobados, count(*)::BIGINT AS total,
       round_even((CAST(count(*) FILTER (WHERE nota < 3.0) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 AS porcentaje_reprobacion
FROM clean_records WHERE grupo_id IS NOT NULL AND materia IS NOT NULL GROUP BY grupo_id, materia
