SELECT id,
       CASE WHEN lease_name IS NULL OR lease_name = '' THEN '–' ELSE lease_name END AS lease_name,
       CASE WHEN well_number IS NULL OR well_number = '' THEN '–' ELSE well_number END AS well_number,
       CASE WHEN current_operator IS NULL OR current_operator = '' THEN '–' ELSE current_operator END
         AS current_operator,
       CASE WHEN hole_direction IS NULL OR hole_direction = '' THEN '–' ELSE hole_direction END AS hole_direction,
       CASE WHEN status IS NULL OR status = '' THEN '–' ELSE status END AS status
FROM wells
