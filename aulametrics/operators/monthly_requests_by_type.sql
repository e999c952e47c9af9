SELECT strftime(timestamp, '%Y-%m') AS mes, tipo_apoyo, count(*)::BIGINT AS solicitudes
FROM clean_records WHERE timestamp IS NOT NULL AND tipo_apoyo IS NOT NULL GROUP BY 1, 2
