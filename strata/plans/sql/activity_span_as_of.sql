WITH snap AS (
  SELECT well_id, date FROM well_production_records WHERE sys_from <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  UNION ALL
  SELECT well_id, date FROM well_production_records_history
  WHERE sys_from <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND sys_to >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT well_id, min(date) AS first_date, max(date) AS last_date
FROM snap WHERE well_id IN (SELECT id FROM wells)
GROUP BY well_id
