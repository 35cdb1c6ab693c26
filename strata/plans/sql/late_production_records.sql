WITH r AS (
  SELECT record_id, well_id, date, sys_from, 0 AS h FROM well_production_records
  UNION ALL
  SELECT record_id, well_id, date, sys_from, 1 FROM well_production_records_history
), f AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sys_from, h, well_id, date NULLS FIRST) = 1
)
SELECT record_id, well_id, date, sys_from AS first_recorded,
       CAST(CAST(sys_from AT TIME ZONE 'UTC' AS DATE) - date AS INTEGER) AS days_late
FROM f
WHERE date IS NOT NULL AND CAST(sys_from AT TIME ZONE 'UTC' AS DATE) - date > 90
