SELECT tipo_apoyo, count(*)::BIGINT AS solicitudes,
       round_even((CAST(count(*) AS DOUBLE) / nullif((SELECT count(tipo_apoyo) FROM clean_records), 0) * 100) * 100, 0) / 100 AS porcentaje
FROM clean_records WHERE tipo_apoyo IS NOT NULL GROUP BY tipo_apoyo
ORDER BY solicitudes DESC, tipo_apoyo LIMIT 3
