WITH RECURSIVE h AS (SELECT DISTINCT * FROM well_production_records_history),
hs AS (
  SELECT * FROM h WHERE sys_to IS NOT NULL AND record_id NOT IN (SELECT record_id FROM well_production_records)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sys_to DESC, sys_from DESC, well_id DESC,
                                                     date DESC NULLS LAST, liquid DESC NULLS LAST,
                                                     water DESC NULLS LAST, gas DESC NULLS LAST) = 1
),
start AS (
  SELECT record_id, sys_from AS ts FROM well_production_records
  UNION ALL SELECT record_id, sys_from FROM hs
),
reach(record_id, ts) AS (
  SELECT record_id, ts FROM start
  UNION
  SELECT e.record_id, e.sys_from FROM h e JOIN reach r ON e.record_id = r.record_id AND e.sys_to = r.ts
),
members AS (
  SELECT h.record_id, h.sys_from,
         (h.sys_to IS NOT NULL AND EXISTS (SELECT 1 FROM reach r WHERE r.record_id = h.record_id AND r.ts = h.sys_to))
         OR EXISTS (SELECT 1 FROM hs WHERE hs.record_id = h.record_id AND hs.sys_to = h.sys_to
                    AND hs.sys_from = h.sys_from AND hs.well_id = h.well_id
                    AND hs.date IS NOT DISTINCT FROM h.date AND hs.liquid IS NOT DISTINCT FROM h.liquid
                    AND hs.water IS NOT DISTINCT FROM h.water AND hs.gas IS NOT DISTINCT FROM h.gas) AS in_chain
  FROM h
  UNION ALL
  SELECT record_id, sys_from, true FROM well_production_records
)
SELECT record_id, count(*) FILTER (WHERE in_chain) AS chain_length, count(*) FILTER (WHERE NOT in_chain) AS orphans,
       min(sys_from) FILTER (WHERE in_chain) AS start_recorded
FROM members GROUP BY record_id
