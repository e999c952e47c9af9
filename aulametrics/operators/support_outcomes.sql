SELECT tipo_apoyo, count(*) AS estudiantes, avg(antes) AS nota_antes, avg(despues) AS nota_despues,
       count(*) FILTER (despues - antes > 0.000001) AS mejoran
FROM (
    SELECT id_estudiante, peticion.tipo_apoyo,
           avg(nota) FILTER ("timestamp" < primera) AS antes,
           avg(nota) FILTER ("timestamp" > primera) AS despues
    FROM clean_records
    JOIN (
        SELECT id_estudiante, tipo_apoyo, min("timestamp") AS primera
        FROM clean_records
        WHERE tipo_apoyo IS NOT NULL AND "timestamp" IS NOT NULL
        GROUP BY ALL
    ) AS peticion USING (id_estudiante)
    GROUP BY ALL
)
WHERE antes IS NOT NULL AND despues IS NOT NULL
GROUP BY tipo_apoyo
