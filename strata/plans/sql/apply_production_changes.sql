WITH r AS (
  SELECT record_id, well_id, date, liquid, water, gas, sys_from, sys_to, 1 AS cur FROM well_production_records
  UNION ALL
  SELECT record_id, well_id, date, liquid, water, gas, sys_from, sys_to, 0 FROM well_production_records_history
), w AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sys_from DESC, cur DESC, sys_to DESC NULLS LAST,
                                                     well_id DESC, date DESC NULLS LAST, liquid DESC NULLS LAST,
                                                     water DESC NULLS LAST, gas DESC NULLS LAST) = 1
)
SELECT record_id, well_id, date, liquid, water, gas, sys_from FROM w
WHERE NOT (cur = 0 AND sys_to IS NOT NULL)
