SELECT 'grupo_materia' AS nivel, grupo_id, materia, count(*) FILTER (WHERE nota < 3.0)::BIGINT AS reprobados, count(*)::BIGINT AS total, round_even((CAST(count(*) FILTER (WHERE nota < 3.0) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 AS porcentaje FROM clean_records WHERE grupo_id IS NOT NULL AND materia IS NOT NULL GROUP BY grupo_id, materia
UNION ALL SELECT 'grupo', grupo_id, NULL, count(*) FILTER (WHERE nota < 3.0)::BIGINT AS reprobados, count(*)::BIGINT AS total, round_even((CAST(count(*) FILTER (WHERE nota < 3.0) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 AS porcentaje FROM clean_records WHERE grupo_id IS NOT NULL AND materia IS NOT NULL GROUP BY grupo_id
UNION ALL SELECT 'materia', NULL, materia, count(*) FILTER (WHERE nota < 3.0)::BIGINT AS reprobados, count(*)::BIGINT AS total, round_even((CAST(count(*) FILTER (WHERE nota < 3.0) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 AS porcentaje FROM clean_records WHERE grupo_id IS NOT NULL AND materia IS NOT NULL GROUP BY materia
UNION ALL SELECT 'total', NULL, NULL, count(*) FILTER (WHERE nota < 3.0)::BIGINT AS reprobados, count(*)::BIGINT AS total, round_even((CAST(count(*) FILTER (WHERE nota < 3.0) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 AS porcentaje FROM clean_records WHERE grupo_id IS NOT NULL AND materia IS NOT NULL
