WITH v AS (
  SELECT DISTINCT uwi, sys_from, sys_to, lease_name, well_number, current_operator, hole_direction, status,
         permit_date, spud_date, rig_release_date, completion_date, 1 AS cur
  FROM wells_history
  UNION ALL
  SELECT uwi, sys_from, NULL::TIMESTAMPTZ, lease_name, well_number, current_operator, hole_direction, status,
         permit_date, spud_date, rig_release_date, completion_date, 2
  FROM wells
), t AS (
  SELECT uwi, sys_from, row_number() OVER w AS pos,
         [lease_name, well_number, current_operator, hole_direction, status,
          strftime(permit_date, '%Y-%m-%d'), strftime(spud_date, '%Y-%m-%d'),
          strftime(rig_release_date, '%Y-%m-%d'), strftime(completion_date, '%Y-%m-%d')] AS vals
  FROM v WINDOW w AS (PARTITION BY uwi ORDER BY sys_from, cur, sys_to ASC NULLS LAST,
    lease_name NULLS FIRST, well_number NULLS FIRST, current_operator NULLS FIRST, hole_direction NULLS FIRST,
    status NULLS FIRST, permit_date NULLS FIRST, spud_date NULLS FIRST, rig_release_date NULLS FIRST,
    completion_date NULLS FIRST)
), pairs AS (
  SELECT a.uwi, b.sys_from AS changed_at, a.vals AS old_vals, b.vals AS new_vals
  FROM t a JOIN t b ON a.uwi = b.uwi AND b.pos = a.pos + 1
), names AS (
  SELECT * FROM (VALUES (1, 'lease_name'), (2, 'well_number'), (3, 'current_operator'), (4, 'hole_direction'),
                        (5, 'status'), (6, 'permit_date'), (7, 'spud_date'), (8, 'rig_release_date'),
                        (9, 'completion_date')) AS n(i, attribute)
)
SELECT p.uwi, p.changed_at, n.attribute, p.old_vals[n.i] AS old_value, p.new_vals[n.i] AS new_value
FROM pairs p CROSS JOIN names n
WHERE p.old_vals[n.i] IS DISTINCT FROM p.new_vals[n.i]
