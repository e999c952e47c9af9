SELECT tipo_usuario AS valor, count(*)::BIGINT AS filas,
       CASE WHEN strip_accents(lower(tipo_usuario)) IN ('estudiante', 'familiar', 'docente')
            THEN strip_accents(lower(tipo_usuario)) END AS rol_probable
FROM clean_records
WHERE tipo_usuario IS NOT NULL AND tipo_usuario NOT IN ('estudiante', 'familiar', 'docente')
GROUP BY tipo_usuario
