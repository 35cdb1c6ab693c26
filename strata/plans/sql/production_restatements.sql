WITH r AS (
  SELECT record_id, well_id, date, liquid, sys_from, NULL::TIMESTAMPTZ AS sys_to, 1 AS cur
  FROM well_production_records
  UNION ALL
  SELECT record_id, well_id, date, liquid, sys_from, sys_to, 0
  FROM (SELECT DISTINCT * FROM well_production_records_history)
), g AS (
  SELECT record_id, count(*) AS revisions, min(sys_from) AS first_recorded, max(sys_from) AS last_recorded,
         max(cur) AS has_cur, sum(1 - cur) AS hist
  FROM r GROUP BY record_id
), fst AS (
  SELECT record_id, liquid FROM r
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sys_from, cur DESC, sys_to DESC NULLS LAST,
                                                     liquid NULLS FIRST) = 1
), lst AS (
  SELECT record_id, liquid, well_id, date FROM r
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sys_from DESC, cur DESC, sys_to DESC NULLS LAST,
                                                     liquid DESC NULLS LAST, well_id DESC, date DESC NULLS LAST) = 1
)
SELECT g.record_id, l.well_id, l.date, g.revisions, g.first_recorded, g.last_recorded,
       f.liquid AS first_liquid, l.liquid AS latest_liquid, g.has_cur = 0 AS deleted
FROM g JOIN fst f USING (record_id) JOIN lst l USING (record_id)
WHERE g.hist > 0
