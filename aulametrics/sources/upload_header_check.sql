SELECT upload_id,
       list_sort(list_filter(names, lambda x: NOT list_contains(['id_estudiante', 'nombre', 'email', 'telefono', 'direccion', 'tipo_usuario', 'fecha_registro', 'timestamp', 'fecha', 'grupo_id', 'materia', 'nota', 'asistencia', 'estado_asistencia', 'habilidades', 'tipo_apoyo'], x))) AS desconocidas,
       list_sort(list_filter(['id_estudiante', 'nombre', 'email', 'telefono', 'direccion', 'tipo_usuario', 'fecha_registro', 'timestamp', 'grupo_id', 'materia', 'nota', 'asistencia', 'estado_asistencia', 'habilidades', 'tipo_apoyo'], lambda k: NOT list_contains(names, k))) AS faltantes,
       len(names) <> len(list_distinct(names)) AS repetidas
FROM (SELECT upload_id, string_split(regexp_replace(header, '^' || chr(65279), ''), ',') AS names FROM upload_files)
