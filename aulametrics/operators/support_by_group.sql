, sizes AS (SELECT grupo_id, count(*) AS filas_grupo FROM clean_records WHERE grupo_id IS NOT NULL GROUP BY grupo_id)
SELECT r.grupo_id, r.tipo_apoyo, count(*)::BIGINT AS solicitudes, s.filas_grupo::BIGINT AS filas_grupo,
       round_even((CAST(count(*) AS DOUBLE) / nullif(s.filas_grupo, 0) * 100) * 100, 0) / 100 AS porcentaje
FROM clean_records r JOIN sizes s ON s.grupo_id = r.grupo_id
WHERE r.tipo_apoyo IS NOT NULL GROUP BY r.grupo_id, r.tipo_apoyo, s.filas_grupo
