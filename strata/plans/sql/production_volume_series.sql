WITH r AS (
  SELECT date, liquid, water, gas FROM well_production_records_history
  WHERE well_id = (SELECT id FROM wells WHERE uwi = (SELECT uwi FROM wells WHERE id = 1))
)
SELECT CAST(rank() OVER (ORDER BY date ASC NULLS LAST) AS BIGINT) AS seq, date, liquid, water, gas FROM r
