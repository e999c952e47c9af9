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
  FROM upload_lines l LEFT JOIN names n ON n.upload_id = l.upload_id)
SELECT f.upload_id, f.file_name, f.uploaded_at,
       count(c.line_no) FILTER (WHERE c.reason IS NULL)::BIGINT AS registros,
       len(string_split(f.header, ','))::BIGINT AS columnas,
       count(c.line_no) FILTER (WHERE c.reason IS NOT NULL)::BIGINT AS rechazados
FROM names f LEFT JOIN classified c ON c.upload_id = f.upload_id
GROUP BY f.upload_id, f.file_name, f.uploaded_at, f.header
