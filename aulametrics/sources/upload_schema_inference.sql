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
  FROM classified WHERE reason IS NULL),
cells AS (
  SELECT upload_id, unnest(generate_series(1, len(vals))) AS posicion, unnest(vals) AS v FROM parsed),
stats AS (
  SELECT upload_id, posicion, count(v) AS n,
         bool_and(regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS BIGINT) IS NOT NULL) FILTER (WHERE v IS NOT NULL) AS is_bigint,
         bool_and(regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) FILTER (WHERE v IS NOT NULL) AS is_double,
         bool_and(lower(v) IN ('true', 'false')) FILTER (WHERE v IS NOT NULL) AS is_boolean
  FROM cells GROUP BY upload_id, posicion),
columns AS (
  SELECT upload_id, unnest(generate_series(1, len(names))) AS posicion, unnest(names) AS columna FROM names)
SELECT c.upload_id, c.posicion::INTEGER AS posicion, c.columna,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'double' WHEN s.is_bigint THEN 'bigint' WHEN s.is_double THEN 'double'
            WHEN s.is_boolean THEN 'boolean' ELSE 'string' END AS tipo
FROM columns c LEFT JOIN stats s ON s.upload_id = c.upload_id AND s.posicion = c.posicion
