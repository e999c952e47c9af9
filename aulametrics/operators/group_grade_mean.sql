SELECT grupo_id, round_even((CAST(sum(CAST(nota AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(nota), 0)) * 100, 0) / 100 AS promedio_nota
FROM clean_records WHERE grupo_id IS NOT NULL GROUP BY grupo_id
