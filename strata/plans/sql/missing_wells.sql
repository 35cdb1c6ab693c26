SELECT k AS uwi, count(*) AS snapshots
FROM (SELECT regexp_replace(uwi, '^\s+|\s+$', '', 'g') AS k FROM page_snapshots) s
WHERE k NOT IN (SELECT uwi FROM wells)
GROUP BY k
