WITH span AS (
  SELECT well_id, min(date) AS lo, max(date) AS hi FROM well_production_records GROUP BY well_id
)
SELECT w.uwi,
       w.lease_name || ' #' || w.well_number AS well_name,
       w.current_operator,
       w.hole_direction,
       array_to_string(list_transform(regexp_extract_all(w.status, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
                                      lambda r: upper(substr(r, 1, 1)) || lower(substr(r, 2))), '') AS well_status,
       strftime(w.permit_date, '%m/%d/%Y') AS permit_date,
       strftime(w.spud_date, '%m/%d/%Y') AS spud_date,
       coalesce(strftime(w.rig_release_date, '%m/%d/%Y'), '–') AS rig_release_date,
       strftime(w.completion_date, '%m/%d/%Y') AS completion_date,
       strftime(s.lo, '%m/%d/%Y') AS first_production_date,
       strftime(s.hi, '%m/%d/%Y') AS last_production_date
FROM wells w LEFT JOIN span s ON s.well_id = w.id
