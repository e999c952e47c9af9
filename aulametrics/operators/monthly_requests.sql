SELECT strftime(timestamp, '%Y-%m') AS mes, count(*)::BIGINT AS solicitudes
FROM clean_records WHERE timestamp IS NOT NULL GROUP BY 1
