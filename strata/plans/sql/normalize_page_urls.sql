WITH u AS (
  SELECT snapshot_id, url, regexp_replace(uwi, '^\s+|\s+$', '', 'g') AS k,
         regexp_replace(regexp_extract(url, '^([^?#]*)', 1), '/+$', '') AS head,
         regexp_extract(url, '^[^?#]*(.*)$', 1) AS tail
  FROM page_snapshots
)
SELECT snapshot_id, head || tail AS normalized, coalesce(suffix(head, '/wells/' || k), false) AS points_to_uwi
FROM u
