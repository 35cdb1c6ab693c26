WITH c AS (SELECT *, count(*) AS n FROM well_production_records GROUP BY ALL),
h AS (SELECT *, count(*) AS n FROM well_production_records_history GROUP BY ALL),
o AS (
  SELECT 'well_production_records' AS table_name, n,
         record_id IS NULL OR well_id IS NULL OR sys_from IS NULL OR date IS NULL OR coalesce(sys_to < sys_from, false)
           OR sys_to IS NOT NULL AS bad
  FROM c
  UNION ALL
  SELECT 'well_production_records_history', n,
         record_id IS NULL OR well_id IS NULL OR sys_from IS NULL OR date IS NULL OR coalesce(sys_to < sys_from, false)
           OR sys_to IS NULL
  FROM h
), t AS (
  SELECT table_name, 'duplicate' AS outcome, sum(n - 1) AS rows FROM o GROUP BY table_name
  UNION ALL SELECT table_name, 'quarantined', count(*) FILTER (WHERE bad) FROM o GROUP BY table_name
  UNION ALL SELECT table_name, 'kept', count(*) FILTER (WHERE NOT bad) FROM o GROUP BY table_name
)
SELECT table_name, outcome, CAST(rows AS BIGINT) AS rows FROM t WHERE rows > 0
