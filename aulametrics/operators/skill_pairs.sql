, items AS (
  SELECT DISTINCT r.record_id, lower(trim(item, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS skill
  FROM clean_records r, unnest(string_split(r.habilidades, ',')) AS t(item)
  WHERE r.habilidades IS NOT NULL),
nonempty AS (SELECT * FROM items WHERE skill <> '')
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*)::BIGINT AS filas
FROM nonempty a JOIN nonempty b ON a.record_id = b.record_id AND a.skill < b.skill
GROUP BY a.skill, b.skill ORDER BY filas DESC, skill_a, skill_b LIMIT 20
