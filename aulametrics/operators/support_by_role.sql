SELECT tipo_usuario, tipo_apoyo, count(*)::BIGINT AS solicitudes,
       round_even((CAST(count(*) AS DOUBLE) / nullif(sum(count(*)) OVER (PARTITION BY tipo_usuario), 0) * 100) * 100, 0) / 100 AS porcentaje
FROM clean_records WHERE tipo_usuario IS NOT NULL AND tipo_apoyo IS NOT NULL GROUP BY 1, 2
