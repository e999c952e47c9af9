, students AS (SELECT DISTINCT id_estudiante FROM clean_records WHERE tipo_usuario = 'estudiante' AND id_estudiante IS NOT NULL),
family AS (SELECT DISTINCT id_estudiante FROM clean_records WHERE tipo_usuario = 'familiar' AND id_estudiante IS NOT NULL),
classes AS (SELECT s.id_estudiante, f.id_estudiante IS NOT NULL AS con_consultas
            FROM students s LEFT JOIN family f ON f.id_estudiante = s.id_estudiante)
SELECT c.con_consultas, count(DISTINCT c.id_estudiante)::BIGINT AS estudiantes,
       round_even((CAST(sum(CAST(r.nota AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(r.nota), 0)) * 100, 0) / 100 AS promedio_nota, round_even((CAST(sum(CAST(r.asistencia AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(r.asistencia), 0)) * 100, 0) / 100 AS asistencia_promedio
FROM classes c LEFT JOIN clean_records r ON r.id_estudiante = c.id_estudiante AND r.tipo_usuario = 'estudiante'
GROUP BY c.con_consultas
