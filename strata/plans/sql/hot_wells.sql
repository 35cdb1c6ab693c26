WITH ids AS (
  SELECT well_id FROM well_production_records
  UNION ALL SELECT well_id FROM well_production_records_history
), c AS (SELECT well_id, count(*) AS rows FROM ids GROUP BY well_id),
t AS (SELECT count(*) AS n FROM ids)
SELECT c.well_id, w.uwi, c.rows, c.rows / t.n AS share
FROM c CROSS JOIN t LEFT JOIN wells w ON w.id = c.well_id
WHERE c.rows >= t.n * 0.01
