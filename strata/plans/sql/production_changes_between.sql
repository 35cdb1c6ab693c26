WITH r AS (
  SELECT record_id, well_id, date, liquid, water, gas, sys_from, NULL::TIMESTAMPTZ AS sys_to, 1 AS cur
  FROM well_production_records
  UNION ALL
  SELECT record_id, well_id, date, liquid, water, gas, sys_from, sys_to, 0 FROM well_production_records_history
), s1 AS (
  SELECT * FROM r WHERE sys_from <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND (cur = 1 OR sys_to >= TIMESTAMPTZ '2024-01-01 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sys_from DESC, cur DESC, sys_to DESC NULLS LAST,
                                                     well_id DESC, date DESC NULLS LAST, liquid DESC NULLS LAST,
                                                     water DESC NULLS LAST, gas DESC NULLS LAST) = 1
), s2 AS (
  SELECT * FROM r WHERE sys_from <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND (cur = 1 OR sys_to >= TIMESTAMPTZ '2025-01-01 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sys_from DESC, cur DESC, sys_to DESC NULLS LAST,
                                                     well_id DESC, date DESC NULLS LAST, liquid DESC NULLS LAST,
                                                     water DESC NULLS LAST, gas DESC NULLS LAST) = 1
)
SELECT coalesce(b.record_id, a.record_id) AS record_id, coalesce(b.well_id, a.well_id) AS well_id,
       CASE WHEN a.record_id IS NULL THEN 'added' WHEN b.record_id IS NULL THEN 'removed' ELSE 'revised' END
         AS change
FROM s1 a FULL OUTER JOIN s2 b ON a.record_id = b.record_id
WHERE a.record_id IS NULL OR b.record_id IS NULL
   OR a.well_id IS DISTINCT FROM b.well_id OR a.date IS DISTINCT FROM b.date
   OR a.liquid IS DISTINCT FROM b.liquid OR a.water IS DISTINCT FROM b.water OR a.gas IS DISTINCT FROM b.gas
