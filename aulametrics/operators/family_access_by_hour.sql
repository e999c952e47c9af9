, access AS (SELECT hour(timestamp) AS h FROM clean_records WHERE tipo_usuario = 'familiar' AND timestamp IS NOT NULL)
SELECT hours.h::INTEGER AS hora, count(access.h)::BIGINT AS accesos
FROM range(24) AS hours(h) LEFT JOIN access ON access.h = hours.h GROUP BY hours.h
