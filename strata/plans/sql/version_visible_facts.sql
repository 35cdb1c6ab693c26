WITH v AS (
  SELECT h.uwi, w.id, h.sys_from AS version_start, h.sys_to AS version_end
  FROM (SELECT DISTINCT * FROM wells_history) h JOIN wells w ON h.uwi = w.uwi
), f AS (
  SELECT 'current' AS source, record_id, well_id, date, sys_from, NULL::TIMESTAMPTZ AS sys_to
  FROM well_production_records
  UNION ALL
  SELECT 'history', record_id, well_id, date, sys_from, sys_to FROM well_production_records_history
)
SELECT v.uwi, v.version_start, v.version_end, f.source, f.record_id, f.date
FROM v LEFT JOIN f
  ON f.well_id = v.id AND f.sys_from <= v.version_start
 AND (f.source = 'current' OR (f.sys_to IS NOT NULL AND f.sys_to >= v.version_start))
