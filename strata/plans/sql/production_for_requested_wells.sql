SELECT record_id, well_id, date, liquid, water, gas, sys_from
FROM well_production_records
WHERE well_id IN (SELECT id FROM wells WHERE uwi IN (
  SELECT regexp_replace(uwi, '^\s+|\s+$', '', 'g') FROM page_snapshots))
