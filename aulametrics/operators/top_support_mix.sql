, top AS (SELECT tipo_apoyo, count(*)::BIGINT AS solicitudes FROM clean_records WHERE tipo_apoyo IS NOT NULL
          GROUP BY tipo_apoyo ORDER BY solicitudes DESC, tipo_apoyo LIMIT 3)
SELECT tipo_apoyo, solicitudes, round_even((CAST(solicitudes AS DOUBLE) / nullif((SELECT sum(solicitudes) FROM top), 0) * 100) * 10, 0) / 10 AS porcentaje_top FROM top
