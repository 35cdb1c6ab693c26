WITH past AS (
  SELECT h.uwi, w.id, h.sys_from, h.sys_to
  FROM (SELECT DISTINCT * FROM wells_history) h JOIN wells w ON h.uwi = w.uwi
), vers AS (
  SELECT uwi, id, sys_from, sys_to, false AS is_current FROM past
  UNION ALL
  SELECT uwi, id, sys_from, NULL::TIMESTAMPTZ, true FROM wells
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY uwi ORDER BY is_current, sys_to ASC NULLS FIRST, sys_from) AS version_no
  FROM vers
), facts AS (
  SELECT well_id, date, sys_from, NULL::TIMESTAMPTZ AS sys_to, true AS cur FROM well_production_records
  WHERE date IS NOT NULL
  UNION ALL
  SELECT well_id, date, sys_from, sys_to, false FROM well_production_records_history WHERE date IS NOT NULL
), past_span AS (
  SELECT v.id, v.sys_from AS t, min(f.date) AS lo, max(f.date) AS hi
  FROM (SELECT DISTINCT id, sys_from FROM past) v
  JOIN facts f ON f.well_id = v.id AND f.sys_from <= v.sys_from
              AND (f.cur OR (f.sys_to IS NOT NULL AND f.sys_to >= v.sys_from))
  GROUP BY v.id, v.sys_from
), cur_span AS (
  SELECT well_id, min(date) AS lo, max(date) AS hi FROM well_production_records GROUP BY well_id
)
SELECT n.uwi,
       CAST(n.version_no AS INTEGER) AS version_no,
       CASE WHEN n.is_current THEN 'Version ' || n.version_no || ' Current' ELSE 'Version ' || n.version_no END
         AS version_name,
       CASE WHEN n.is_current THEN strftime(n.sys_from AT TIME ZONE 'UTC', '%m/%d/%Y %I:%M %p')
            ELSE strftime(n.sys_from AT TIME ZONE 'UTC', '%m/%d/%Y %I:%M %p') || ' - '
                 || coalesce(strftime(n.sys_to AT TIME ZONE 'UTC', '%m/%d/%Y %I:%M %p'), '–') END AS date_range,
       coalesce(strftime(CASE WHEN n.is_current THEN c.lo ELSE p.lo END, '%m/%d/%Y'), '–') AS first_production_date,
       coalesce(strftime(CASE WHEN n.is_current THEN c.hi ELSE p.hi END, '%m/%d/%Y'), '–') AS last_production_date
FROM numbered n
LEFT JOIN past_span p ON NOT n.is_current AND p.id = n.id AND p.t = n.sys_from
LEFT JOIN cur_span c ON n.is_current AND c.well_id = n.id
