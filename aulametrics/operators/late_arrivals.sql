SELECT strftime(loaded_at, '%Y-%m') AS mes_llegada, count(*)::BIGINT AS filas,
       count(*) FILTER (WHERE timestamp IS NULL)::BIGINT AS sin_fecha,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(timestamp) > 604800000000)::BIGINT AS tardias,
       max(floor((epoch_us(loaded_at) - epoch_us(timestamp)) / 86400000000))::BIGINT AS retraso_max_dias
FROM clean_records GROUP BY strftime(loaded_at, '%Y-%m')
