SELECT materia, strftime(timestamp, '%Y-%m') AS mes, count(*)::BIGINT AS notas,
       round_even((CAST(sum(CAST(nota AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(nota), 0)) * 100, 0) / 100 AS promedio_nota, count(*) FILTER (WHERE nota < 3.0)::BIGINT AS reprobadas,
       round_even((CAST(count(*) FILTER (WHERE nota < 3.0) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 AS porcentaje_reprobacion
FROM clean_records WHERE materia IS NOT NULL AND timestamp IS NOT NULL AND nota IS NOT NULL
GROUP BY materia, strftime(timestamp, '%Y-%m')
