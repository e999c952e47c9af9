SELECT id_estudiante FROM clean_records WHERE tipo_usuario = 'estudiante' AND id_estudiante IS NOT NULL
EXCEPT
SELECT id_estudiante FROM clean_records WHERE tipo_usuario = 'familiar' AND id_estudiante IS NOT NULL
