SELECT grupo_id, count(nota)::BIGINT AS nota_count, round_even((CAST(sum(CAST(nota AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(nota), 0)) * 100, 0) / 100 AS nota_mean, round_even((stddev_samp(nota)) * 100, 0) / 100 AS nota_std, round_even((min(nota)) * 100, 0) / 100 AS nota_min, round_even(quantile_cont(CAST(round(nota * 100) AS DOUBLE), 0.25), 0) / 100 AS nota_p25, round_even(quantile_cont(CAST(round(nota * 100) AS DOUBLE), 0.5), 0) / 100 AS nota_p50, round_even(quantile_cont(CAST(round(nota * 100) AS DOUBLE), 0.75), 0) / 100 AS nota_p75, round_even((max(nota)) * 100, 0) / 100 AS nota_max, count(asistencia)::BIGINT AS asistencia_count, round_even((CAST(sum(CAST(asistencia AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(asistencia), 0)) * 100, 0) / 100 AS asistencia_mean, round_even((stddev_samp(asistencia)) * 100, 0) / 100 AS asistencia_std, round_even((min(asistencia)) * 100, 0) / 100 AS asistencia_min, round_even(quantile_cont(CAST(round(asistencia * 100) AS DOUBLE), 0.25), 0) / 100 AS asistencia_p25, round_even(quantile_cont(CAST(round(asistencia * 100) AS DOUBLE), 0.5), 0) / 100 AS asistencia_p50, round_even(quantile_cont(CAST(round(asistencia * 100) AS DOUBLE), 0.75), 0) / 100 AS asistencia_p75, round_even((max(asistencia)) * 100, 0) / 100 AS asistencia_max
FROM clean_records WHERE grupo_id IS NOT NULL GROUP BY grupo_id
