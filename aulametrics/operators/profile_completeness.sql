SELECT (nombre IS NOT NULL AND email IS NOT NULL AND telefono IS NOT NULL AND direccion IS NOT NULL) AS completado, count(*)::BIGINT AS cantidad,
       round_even((CAST(count(*) AS DOUBLE) / nullif((SELECT count(*) FROM clean_records), 0) * 100) * 100, 0) / 100 AS porcentaje
FROM clean_records GROUP BY 1
