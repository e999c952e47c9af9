SELECT *
FROM (
    SELECT id_estudiante,
           avg(asistencia) FILTER (NOT reciente) AS asistencia_anterior,
           avg(asistencia) FILTER (reciente) AS asistencia_reciente,
           avg(asistencia) FILTER (NOT reciente) - avg(asistencia) FILTER (reciente) AS descenso,
           count(*) FILTER (NOT reciente) AS filas_anteriores,
           count(*) FILTER (reciente) AS filas_recientes
    FROM (
        SELECT id_estudiante, asistencia,
               date_trunc('month', timestamp) >= date_trunc('month', max(timestamp) OVER ()) - INTERVAL 2 MONTH AS reciente
        FROM clean_records
        WHERE id_estudiante IS NOT NULL AND timestamp IS NOT NULL AND asistencia IS NOT NULL
    )
    GROUP BY id_estudiante
)
WHERE descenso > 0.000001
