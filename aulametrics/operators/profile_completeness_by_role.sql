SELECT tipo_usuario, (nombre IS NOT NULL AND email IS NOT NULL AND telefono IS NOT NULL AND direccion IS NOT NULL) AS completado, count(*)::BIGINT AS cantidad,
       round_even((CAST(count(*) AS DOUBLE) / nullif(sum(count(*)) OVER (PARTITION BY tipo_usuario), 0) * 100) * 100, 0) / 100 AS porcentaje
FROM clean_records WHERE tipo_usuario IS NOT NULL GROUP BY 1, 2
