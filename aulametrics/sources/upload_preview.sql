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
SELECT upload_id, line_no, line FROM (
  SELECT upload_id, line_no, line, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS rn
  FROM classified WHERE reason IS NULL)
WHERE rn <= 5
