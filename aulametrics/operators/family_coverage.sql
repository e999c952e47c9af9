, students AS (SELECT DISTINCT id_estudiante FROM clean_records WHERE tipo_usuario = 'estudiante' AND id_estudiante IS NOT NULL),
family AS (SELECT DISTINCT id_estudiante FROM clean_records WHERE tipo_usuario = 'familiar' AND id_estudiante IS NOT NULL)
SELECT (SELECT count(*) FROM family)::BIGINT AS estudiantes_con_consultas,
       (SELECT count(*) FROM (SELECT id_estudiante FROM students EXCEPT SELECT id_estudiante FROM family))::BIGINT AS estudiantes_sin_interaccion,
       (SELECT count(*) FROM students)::BIGINT AS total_estudiantes
