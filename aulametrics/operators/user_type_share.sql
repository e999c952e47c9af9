SELECT tipo_usuario AS tipo, count(*)::BIGINT AS cantidad,
       round_even((CAST(count(*) AS DOUBLE) / nullif(sum(count(*)) OVER (), 0) * 100) * 100, 0) / 100 AS porcentaje
FROM clean_records WHERE tipo_usuario IS NOT NULL GROUP BY tipo_usuario
