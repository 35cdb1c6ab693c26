WITH vis AS (
  SELECT w.*, NULL::TIMESTAMPTZ AS sys_to, 1 AS cur FROM wells w
  WHERE sys_from <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
  UNION ALL
  SELECT h.*, 0 FROM (SELECT DISTINCT * FROM wells_history) h
  WHERE sys_from <= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND sys_to >= TIMESTAMPTZ '2024-06-30 00:00:00+00'
), pick AS (
  SELECT * FROM vis
  QUALIFY row_number() OVER (PARTITION BY uwi ORDER BY sys_from DESC, cur DESC, sys_to DESC NULLS LAST, id DESC,
    lease_name DESC NULLS LAST, well_number DESC NULLS LAST, current_operator DESC NULLS LAST,
    hole_direction DESC NULLS LAST, status DESC NULLS LAST, permit_date DESC NULLS LAST,
    spud_date DESC NULLS LAST, rig_release_date DESC NULLS LAST, completion_date DESC NULLS LAST) = 1
), snap AS (
  SELECT well_id, date FROM well_production_records WHERE sys_from <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
  UNION ALL
  SELECT well_id, date FROM well_production_records_history
  WHERE sys_from <= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND sys_to >= TIMESTAMPTZ '2024-06-30 00:00:00+00'
), span AS (SELECT well_id, min(date) AS lo, max(date) AS hi FROM snap GROUP BY well_id)
SELECT p.uwi,
       p.lease_name || ' #' || p.well_number AS well_name,
       p.current_operator, p.hole_direction,
       array_to_string(list_transform(regexp_extract_all(p.status, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
                                      lambda r: upper(substr(r, 1, 1)) || lower(substr(r, 2))), '') AS well_status,
       strftime(p.permit_date, '%m/%d/%Y') AS permit_date,
       strftime(p.spud_date, '%m/%d/%Y') AS spud_date,
       coalesce(strftime(p.rig_release_date, '%m/%d/%Y'), '–') AS rig_release_date,
       strftime(p.completion_date, '%m/%d/%Y') AS completion_date,
       strftime(s.lo, '%m/%d/%Y') AS first_production_date,
       strftime(s.hi, '%m/%d/%Y') AS last_production_date
FROM pick p LEFT JOIN span s ON s.well_id = p.id
