SELECT upload_id, primera_subida, upload_id <> primera_subida AS repetida, lineas
FROM (
    SELECT upload_id, lineas, first_value(upload_id) OVER (PARTITION BY header, contenido ORDER BY uploaded_at, upload_id) AS primera_subida
    FROM (
        SELECT f.upload_id, f.uploaded_at, f.header, count(l.line_no) AS lineas,
               list((l.line_no, l.line) ORDER BY l.line_no) FILTER (l.line_no IS NOT NULL) AS contenido
        FROM upload_files f LEFT JOIN upload_lines l ON l.upload_id = f.upload_id
        GROUP BY ALL
    )
)
