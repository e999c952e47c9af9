WITH names AS (
  SELECT upload_id, header, file_name, uploaded_at,
         string_split(regexp_replace(header, '^' || chr(65279), ''), ',') AS names
  FROM upload_files),
classified AS (
  SELECT l.upload_id, l.line_no, l.line, n.names,
         CASE WHEN length(l.line) = 0 THEN 'empty'
              WHEN (length(l.line) - length(replace(l.line, '"', ''))) % 2 = 1 THEN 'unclosed_quote'
              WHEN len(regexp_extract_all(',' || l.line, ',((?:[^",]|"[^"]*")*)', 1)) <> coalesce(len(n.names), 0) THEN 'field_count'
         END AS reason
  FROM upload_lines l LEFT JOIN names n ON n.upload_id = l.upload_id),
parsed AS (
  SELECT upload_id, line_no, line, names,
         list_transform(regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*")*)', 1),
                        lambda f: CASE WHEN (CASE WHEN contains(f, '"') THEN replace(regexp_replace(f, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') ELSE f END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE trim(CASE WHEN contains(f, '"') THEN replace(regexp_replace(f, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') ELSE f END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) END) AS vals
  FROM classified WHERE reason IS NULL)
SELECT upload_id, line_no,
  TRY_CAST(regexp_extract(vals[list_position(names, 'id_estudiante')], '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS "id_estudiante",
  vals[list_position(names, 'nombre')] AS "nombre",
  vals[list_position(names, 'email')] AS "email",
  vals[list_position(names, 'telefono')] AS "telefono",
  vals[list_position(names, 'direccion')] AS "direccion",
  vals[list_position(names, 'tipo_usuario')] AS "tipo_usuario",
  TRY_CAST(replace(regexp_extract(vals[list_position(names, 'fecha_registro')], '^([0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?)$', 1), 'T', ' ') AS TIMESTAMP) AS "fecha_registro",
  TRY_CAST(replace(regexp_extract(vals[list_position(names, 'timestamp')], '^([0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?)$', 1), 'T', ' ') AS TIMESTAMP) AS "timestamp",
  TRY_CAST(regexp_extract(vals[list_position(names, 'grupo_id')], '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS "grupo_id",
  vals[list_position(names, 'materia')] AS "materia",
  TRY_CAST(regexp_extract(vals[list_position(names, 'nota')], '^([+-]?[0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE) AS "nota",
  TRY_CAST(regexp_extract(vals[list_position(names, 'asistencia')], '^([+-]?[0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE) AS "asistencia",
  vals[list_position(names, 'estado_asistencia')] AS "estado_asistencia",
  vals[list_position(names, 'habilidades')] AS "habilidades",
  vals[list_position(names, 'tipo_apoyo')] AS "tipo_apoyo"
FROM parsed
