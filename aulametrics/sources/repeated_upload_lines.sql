SELECT upload_id, line_no, primera_linea FROM (
  SELECT upload_id, line_no, min(line_no) OVER (PARTITION BY upload_id, line) AS primera_linea FROM upload_lines)
WHERE line_no > primera_linea
