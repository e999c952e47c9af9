SELECT materia, count(nota)::BIGINT AS nota_count, round_even((CAST(sum(CAST(nota AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(nota), 0)) * 100, 0) / 100 AS nota_mean, round_even((stddev_samp(nota)) * 100, 0) / 100 AS nota_std, round_even((min(nota)) * 100, 0) / 100 AS nota_min, round_even(quantile_cont(CAST(round(nota * 100) AS DOUBLE), 0.25), 0) / 100 AS nota_p25, round_even(quantile_cont(CAST(round(nota * 100) AS DOUBLE), 0.5), 0) / 100 AS nota_p50, round_even(quantile_cont(CAST(round(nota * 100) AS DOUBLE), 0.75), 0) / 100 AS nota_p75, round_even((max(nota)) * 100, 0) / 100 AS nota_max
FROM clean_records WHERE materia IS NOT NULL GROUP BY materia
