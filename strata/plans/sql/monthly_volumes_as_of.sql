WITH snap AS (
  SELECT record_id, well_id, date, liquid, water, gas, sys_from, NULL::TIMESTAMPTZ AS sys_to, 1 AS cur
  FROM well_production_records WHERE sys_from <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
  UNION ALL
  SELECT record_id, well_id, date, liquid, water, gas, sys_from, sys_to, 0
  FROM well_production_records_history
  WHERE sys_from <= TIMESTAMPTZ '2025-06-30 00:00:00+00' AND sys_to >= TIMESTAMPTZ '2025-06-30 00:00:00+00'
), latest AS (
  SELECT * FROM snap
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sys_from DESC, cur DESC, sys_to DESC NULLS LAST,
                                                     well_id DESC, date DESC NULLS LAST, liquid DESC NULLS LAST,
                                                     water DESC NULLS LAST, gas DESC NULLS LAST) = 1
)
SELECT well_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(liquid) AS liquid, sum(water) AS water,
       sum(gas) AS gas, count(*) AS records
FROM latest WHERE date IS NOT NULL
GROUP BY well_id, date_trunc('month', date)
