SELECT materia, count(*) FILTER (WHERE nota < 3.0)::BIGINT AS reprobados, count(*)::BIGINT AS total_estudiantes,
       round_even((CAST(count(*) FILTER (WHERE nota < 3.0) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 AS porcentaje_reprobacion
FROM clean_records WHERE materia IS NOT NULL GROUP BY materia
