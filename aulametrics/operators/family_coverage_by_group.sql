, members AS (SELECT DISTINCT grupo_id, id_estudiante FROM clean_records
              WHERE tipo_usuario = 'estudiante' AND id_estudiante IS NOT NULL AND grupo_id IS NOT NULL),
family AS (SELECT DISTINCT id_estudiante FROM clean_records WHERE tipo_usuario = 'familiar' AND id_estudiante IS NOT NULL)
SELECT m.grupo_id, count(*)::BIGINT AS estudiantes, count(f.id_estudiante)::BIGINT AS con_consultas,
       round_even((CAST(count(f.id_estudiante) AS DOUBLE) / nullif(count(*), 0) * 100) * 100, 0) / 100 AS porcentaje
FROM members m LEFT JOIN family f ON f.id_estudiante = m.id_estudiante GROUP BY m.grupo_id
